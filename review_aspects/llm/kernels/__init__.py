"""NumPy inner loops that tasks apply to one bounded batch of rows at a time."""
