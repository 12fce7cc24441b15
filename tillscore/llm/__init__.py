"""Prepare text corpora for language model training: filtering, deduplication, decontamination and mixing.

Nothing else in the library imports this package. Its task functions are pickled by value, so executors need the
third-party dependencies installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
