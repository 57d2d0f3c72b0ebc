"""Preparing text corpora for language-model training.

Each module is one operator over a DataFrame of texts; ``jobs`` applies them
to stored tables.  Operators read only the id and text columns they are given,
so other columns of the input never clash with their own.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors inside the jobs that use
# them, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
