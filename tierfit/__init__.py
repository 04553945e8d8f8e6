"""Regression analysis of large panel datasets at multiple disclosure tiers, built on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few NumPy routines that run on executors are serialized with each task,
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
