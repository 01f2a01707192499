"""Parse weather records from service responses, cache them by day and join them to appointments."""
