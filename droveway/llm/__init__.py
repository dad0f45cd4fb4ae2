"""Operators that prepare a text corpus for training language models.

Nothing else in Droveway imports this package. ``queries`` applies each operator to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party libraries but not Droveway itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
