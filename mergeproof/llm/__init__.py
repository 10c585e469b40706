"""Operators that turn crawled pages and documents into training data for language models.

The rest of the library doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it needn't be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
