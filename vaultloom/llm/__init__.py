"""Operators that prepare text corpora for training language models.

They take DataFrames of documents with an integer ``doc_id`` column and a ``text`` column, and ignore
all other columns regardless of name. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Serialize helpers with the tasks that call them, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
