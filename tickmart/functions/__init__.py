"""Column expressions shared by all jobs: time, prices and JSON payloads."""
