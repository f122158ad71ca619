"""Daily stock panels, price charts, forecasting models and backtests on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy helpers with each task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
