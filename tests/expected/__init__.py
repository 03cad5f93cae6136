"""Naive pure-Python reference implementations that compute each report's expected output.

This package does not import the library, and all arithmetic uses Python's arbitrary-precision
integers. Each function is named after its report, takes the :class:`World` loaded from an input
directory, and yields one tuple per row.
"""
