"""Operators that prepare a text corpus for training language models.

Each module defines one operator or a model used by one operator. Operators take DataFrames and
input column names, and ignore all other columns. When an operator adds columns to its input, it
overwrites existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
