"""Training corpus preparation: extraction, filtering, deduplication, mixing and sharding.

Each operator is a separate module that takes and returns DataFrames. ``jobs`` applies them to a
directory of tables, and ``core`` contains shared utilities. Nothing else in the library depends
on this package.

Operators read only their documented columns, so extra input columns cannot cause name
collisions. Unless documented otherwise, an operator returns one output row per input row.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
