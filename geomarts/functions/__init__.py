"""Column expressions shared by the operators: distance, time and id parsing."""
