"""Column expressions shared by all jobs. They use built-in functions only."""
