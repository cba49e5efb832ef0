"""Text preparation for language-model training: counting, scoring, cleaning, mixing and sharding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column; some also
read ``lang`` and ``source``. Other columns are ignored regardless of name, and empty input
produces empty output. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
