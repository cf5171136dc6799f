"""Catalog matching and competitive price analysis on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, pandas and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
