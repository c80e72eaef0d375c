"""Jobs and analyses, with one package per domain.

In each package, `queries` contains functions that take `(spark, data_dir)` and compute a result
from a folder of raw tables, and `jobs` contains the steps that write tables.
"""
