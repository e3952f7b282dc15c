"""Matinee: a two-stage movie recommender (recall, then rank) built on Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few NumPy helpers used in tasks are serialized with those tasks, and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
