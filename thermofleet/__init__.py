"""Spark jobs for processing telemetry from a fleet of connected heat-pump water heaters."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the functions used in tasks by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
