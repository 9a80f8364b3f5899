"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so that the
# cluster's machines need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
