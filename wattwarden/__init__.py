"""Anomaly detection for large collections of electricity load time series on Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value the few functions that run on executors, so executors need NumPy, pandas and
# Arrow but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
