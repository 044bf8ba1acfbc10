"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. ``jobs`` applies each operator to the tables
in a corpus folder.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
