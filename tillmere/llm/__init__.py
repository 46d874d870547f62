"""Operators that turn a text corpus into training data for language models.

The operators take DataFrames with ``doc_id`` and ``text`` columns, process each document in full, and treat null text
as an empty string. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that, like the rest of the library, this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
