"""Column expressions shared by the jobs: numbers, dates and text."""
