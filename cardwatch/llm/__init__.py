"""Text corpus preparation for language model training: filtering, deduplication, scoring and packing.

The rest of the library does not depend on this subpackage. See `documents.py` for how its
operators handle nulls, duplicate rows and extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
