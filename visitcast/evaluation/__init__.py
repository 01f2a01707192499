"""Evaluation of scores against observed outcomes, and decision threshold selection."""
