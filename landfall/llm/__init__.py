"""Prepare a text corpus for language model training: filter, deduplicate, mix and tokenize."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
