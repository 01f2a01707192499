"""Spark jobs for forecasting clinic appointment no-shows and planning interventions."""

__version__ = "0.1.0"
