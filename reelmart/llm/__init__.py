"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only NumPy, pandas and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
