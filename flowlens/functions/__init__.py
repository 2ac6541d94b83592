"""Column expressions shared by operators: text, numbers and IP addresses."""
