"""Operators that turn a raw text corpus into training data for language models.

Spark handles partitioning and shuffling; NumPy and Arrow do the computation within each task, on bounded-size slices.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors only need the third-party libraries installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
