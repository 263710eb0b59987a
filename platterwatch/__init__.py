"""Predict hard-disk failures from daily SMART telemetry, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the NumPy helpers used in tasks are serialized with them. Executors then
# need NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
