"""Text preprocessing for language model training, from raw web pages to packed token IDs.

Each operator takes DataFrames and has its own module; ``queries`` applies them to the tables in a
data directory. Spark handles partitioning, aggregation and joins. ``kernels`` contains the NumPy
code that each task runs on a bounded subset of the rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
