"""Preparing text corpora for language-model training: cleaning, deduplication, scoring, mixing and tokenising."""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside tasks travel with the job, so the
# package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
