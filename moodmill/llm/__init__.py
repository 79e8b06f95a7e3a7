"""Text corpus preparation for language model training.

Nothing else in the library depends on this package. Its operators run Python on the executors. That
code is pickled by value with the tasks, so executors need only the third-party packages installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
