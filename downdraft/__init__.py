"""Predict short-term price drops and their size in large panels of market bars, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few functions that run in Python workers are pickled by value, so executors need NumPy
# and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
