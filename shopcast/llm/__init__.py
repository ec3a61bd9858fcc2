"""Operators that turn a raw text corpus into training data."""

import sys

from pyspark import cloudpickle

# Functions of this package run in Python workers; they travel by value, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
