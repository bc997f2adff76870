"""Column expressions shared by every job; all run inside Spark's codegen."""
