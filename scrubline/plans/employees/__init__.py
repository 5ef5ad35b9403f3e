"""Queries and maintenance jobs over the employee database."""
