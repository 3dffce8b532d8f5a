"""Operators that prepare text for training language models.

Functions of this package run inside Spark's Python workers. They are sent to
the workers by value, so that executors need no copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
