"""Text preprocessing for language model training: cleaning, deduplication, scoring and packing.

Each operator is a module of DataFrame transformations, and ``plans`` runs them on stored tables.
Spark handles partitioning, joins and aggregation; NumPy and Arrow process batches inside the
tasks. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
