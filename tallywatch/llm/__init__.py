"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Null text is treated as empty. Operators named
``with_...`` add their output columns to the input, overwriting columns of the same name and passing all others
through. The remaining operators read only their documented columns and return a DataFrame with its own schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its array code ships with tasks and executors need only NumPy, pandas and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
