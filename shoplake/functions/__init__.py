"""Column expressions shared by the jobs: JSON text, time labels, score tables, text matching."""
