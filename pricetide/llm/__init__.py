"""Prepare text corpora for language model training.

Nothing else in the library depends on this package. Its operators read only the columns they
specify, so extra input columns have no effect, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
