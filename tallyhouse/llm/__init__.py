"""Text corpus preparation for language model training: filtering, deduplication, scoring and mixing.

Nothing else in the library imports this package. ``README.md`` in this directory describes its operators.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
