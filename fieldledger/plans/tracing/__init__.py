"""Intermediate steps of the two daily reports, for tracing an unexpected row or metric back to its cause."""
