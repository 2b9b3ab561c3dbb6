"""Text corpus preprocessing for language model training.

Operators take documents as a DataFrame with a bigint `doc_id` and a string `text`. Spark handles
partitioning, grouping and joins; within a task, NumPy and Arrow process one bounded block of
rows at a time. `queries` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
