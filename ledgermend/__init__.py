"""Ledgermend: find failed payments, repost them and reconcile the results with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so that the few helpers used inside tasks are serialized with the task and
# executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
