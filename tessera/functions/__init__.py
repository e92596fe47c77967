"""Column expressions shared by the operators: text parsing and scores."""
