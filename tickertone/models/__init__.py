"""Classifiers that predict the next bar's direction, trained across all tickers or per series."""

import sys

from pyspark import cloudpickle

# Pickle the task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
