"""Spark jobs for training and evaluating track recommenders on play counts."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so the NumPy helpers are serialised with the tasks that use them.
# Executors then need NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
