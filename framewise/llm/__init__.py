"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors then need no copy of this package
