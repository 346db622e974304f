"""Training corpus preparation: filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need shelfcast installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
