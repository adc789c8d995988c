"""Prepare text corpora for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns, plus ``source`` or
``lang`` where documented. Other columns do not affect the result. Operators that return their input
rows pass those columns through, overwriting any that share a name with an output column.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors can run this package's task functions without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
