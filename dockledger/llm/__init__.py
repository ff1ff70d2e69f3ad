"""Prepare text corpora for language-model training: extract, filter, deduplicate, mix, pack and shard.

Nothing else in the library depends on this package. Its array code is pickled by value and shipped with each task,
so executors need numpy, pyarrow, xxhash and tokenizers, but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
