"""Readers for source tables, SQL databases and hand-edited payroll, goal and time clock files."""
