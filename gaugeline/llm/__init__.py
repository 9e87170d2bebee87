"""Operators that turn crawled pages and raw documents into training data for language models.

Nothing else in the library depends on this subpackage. Its task code is pickled by value, so
executors need NumPy, PyArrow, pandas, xxhash and sentencepiece, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
