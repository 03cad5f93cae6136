"""Built-in reports. Each takes a SparkSession and an input directory and returns a DataFrame.

Reports that analyse chain data, rather than load it, also accept a store instead of the directory.

Binary values are returned as upper-case hex and 256-bit integers as exact decimal strings. Reports
that build a table write it to a new store in the shared scratch directory and read the rows back.
To maintain a persistent store, use :mod:`chainmill.plans` or :mod:`chainmill.streaming`.
"""
