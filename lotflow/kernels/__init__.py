"""Sequential algorithms that can't be expressed in SQL. Each runs inside a task, on input of bounded size.

These modules are pickled by value with the tasks, so the package doesn't need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
