"""Training corpus preparation: filtering, deduplication, scanning, archiving, tokenising and packing.

Operators select their required columns by name and ignore any extra columns. Row-level operators return one row
per input row, including duplicates.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
