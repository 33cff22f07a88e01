"""Text corpus preparation for language-model training: filter, deduplicate, count, pack, shard."""

import sys

from pyspark import cloudpickle

# Pickle worker functions by value so they ship with their tasks. Executors then need NumPy,
# PyArrow, xxhash and tokenizers installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
