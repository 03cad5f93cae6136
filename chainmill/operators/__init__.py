"""Transformations from DataFrames to DataFrames. None of them knows where a table is stored.

Every input and result has a ``chain`` column, so one plan serves all chains. Addresses, hashes
and 256-bit amounts stay binary until :func:`chainmill.functions.display.readable`.

Most operators are lazy. Those that loop, or use a result several times, save it in
:mod:`chainmill.scratch` and so start jobs when they are called.
"""
