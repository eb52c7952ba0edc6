"""Card-fraud detection on Spark: ingest, repair, train, score, evaluate and report."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few functions that run in Python workers by value, so executors need numpy and
# pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
