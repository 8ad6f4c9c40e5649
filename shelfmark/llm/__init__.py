"""Operators that turn raw documents and web pages into training data for language models.

Each operator takes and returns DataFrames, and reads only the columns it documents. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
