"""Readers for input data and storage for job results."""
