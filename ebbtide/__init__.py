"""Spark jobs for researching, running and reporting on a daily price-reversal strategy."""
