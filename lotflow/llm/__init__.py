"""Text corpus preparation for language-model training: filtering, deduplication, scanning, packing and sharding.

Functions that run inside tasks are pickled by value, so the package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
