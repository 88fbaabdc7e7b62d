"""Operators for preparing language-model training data at scale.

Each module holds one operator with its general interface and a function
``(spark, folder)`` that applies it to the tables of a folder.  Nothing else in
the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their tasks; executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
