"""Corpus preprocessing for language-model training: extraction, filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package. Unless documented otherwise, operators preserve their input
rows and columns and add their output columns, overwriting any with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
