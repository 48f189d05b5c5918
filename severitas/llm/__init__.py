"""Operators that prepare web-scale text for language-model training.

Each module holds one operator, general over column names, and a query that
applies it to a whole table of a folder. Operators that judge rows return the
input row in a struct column ``row`` next to their own columns, so no column
of the input can clash with a result and none is lost.
"""

import sys

from pyspark import cloudpickle

# Functions for Python workers travel whole, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
