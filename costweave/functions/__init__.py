"""Column expressions shared by the operators: text cleaning, time, money and classification."""
