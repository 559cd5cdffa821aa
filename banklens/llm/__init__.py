"""Operators that prepare text corpora for language-model training: each module holds one
operator with its own interface, and the query that applies it to a folder of tables."""

import sys

from pyspark import cloudpickle

# Send the functions of this package to the executors with the tasks, so that these need no
# installation of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
