"""Operators that prepare a text corpus for training a language model.

Nothing else in Tallyline imports this package. Each operator reads only the specified columns,
so extra columns never affect it, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
