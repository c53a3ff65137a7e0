"""Preparation of text corpora for training language models: filters, deduplication, mixing, encoding, archives."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
