"""The NumPy and Arrow arithmetic that tasks apply to their share of the rows."""
