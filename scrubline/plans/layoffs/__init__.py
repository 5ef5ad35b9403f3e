"""Cleaning the two layoff feeds, auditing the steps and reporting on the result."""
