"""Operators that turn a corpus of documents into training data.

A corpus is a DataFrame with ``doc_id`` and ``text``. Operators read only the columns they name, so
additional columns can have any name. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle Python worker code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
