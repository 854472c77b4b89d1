"""Column helpers shared by the operators: time, numbers and message text."""
