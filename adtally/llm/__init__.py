"""Text corpus preparation for language model training.

Documents are DataFrames with ``doc_id`` (long) and ``text`` columns. Unless documented otherwise:

- null text is treated as an empty string, and long texts are never truncated;
- empty input produces an empty result with the usual schema;
- operators that return documents preserve their other columns, and an added column overwrites any input
  column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
