"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Ship the functions of this package to Python workers by value, so executors
# do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
