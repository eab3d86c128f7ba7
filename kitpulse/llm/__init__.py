"""Operators that turn crawled pages and documents into training data for language models.

Functions of this package travel to the tasks by value, so executors need the
libraries it uses but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
