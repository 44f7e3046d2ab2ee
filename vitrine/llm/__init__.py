"""Preparing text for language-model training: cleaning, deduplication, scoring and mixing."""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry this package's code, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
