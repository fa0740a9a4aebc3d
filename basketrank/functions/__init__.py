"""Column expressions: the rating arithmetic, lenient JSON typing, JSON text
pieces and document timestamps, plus shipping of task-side Python code."""
