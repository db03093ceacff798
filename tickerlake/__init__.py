"""Daily stock-price loading, index analysis, forecasting and backtesting on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors need
# NumPy, pandas and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
