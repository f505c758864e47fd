"""Column expressions shared by all jobs: time arithmetic, strict parsing and measures."""
