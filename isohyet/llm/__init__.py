"""Operators that turn a corpus of documents into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Each operator selects
only the columns it needs, so other columns never cause name collisions. Row-wise operators take
``keep``, the input columns to pass through to the result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
