"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames of documents with an integer ``doc_id`` column and a ``text`` column. Nothing
else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
