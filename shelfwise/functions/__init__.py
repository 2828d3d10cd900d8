"""Column expressions shared by the jobs: labels, numbers, dates, text and JSON."""
