"""Column expressions: every function maps Columns to a Column, JVM-side.

Null in gives null out.  Nothing here runs Python per row.
"""
