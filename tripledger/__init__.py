"""Incremental reporting on corporate cab bookings with Apache Spark.

Each branch extracts a daily *snapshot* of one month's bookings, reports those not yet processed
and records their booking numbers in a monthly *ledger*. This package runs that pipeline for all
branches and any length of history at once.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that tasks run by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
