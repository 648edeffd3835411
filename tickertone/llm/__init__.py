"""Prepare text corpora for training language models: identify, clean, deduplicate, score and pack.

Unless an operator documents otherwise, null text is treated as empty, duplicate rows get no special
handling, empty input produces an empty result, and output columns overwrite input columns of the
same name. Texts are always read in full; task memory grows only with the longest single text.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
