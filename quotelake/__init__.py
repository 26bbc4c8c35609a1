"""A market-data lake on Spark: raw log, validated facts, published snapshots and analytics."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that helpers used in Python tasks are serialized with the task and
# executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
