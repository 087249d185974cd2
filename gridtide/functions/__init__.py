"""Column expressions: numbers, wall-clock times, grid measures and the sustainability score."""
