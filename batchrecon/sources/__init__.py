"""Readers that turn stored tables and landing folders into DataFrames."""
