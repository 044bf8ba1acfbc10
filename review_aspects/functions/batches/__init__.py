"""NumPy helpers that tasks apply to one Arrow batch at a time.

They cover the few inner loops for which Spark's expressions are several times slower.
"""

import sys

from pyspark import cloudpickle

# Serialise this package by value with each task's function, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
