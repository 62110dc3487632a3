"""Preparing a training corpus: the operators that run over tables of documents."""

import sys

from pyspark import cloudpickle

# Ship functions to the Python workers by value, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
