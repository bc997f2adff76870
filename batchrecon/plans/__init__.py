"""End-to-end jobs: loads that write the stores, exports that write reports."""
