"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators read ``doc_id`` and ``text`` and ignore other columns. Null
text is treated as empty. Rows with a null ID are dropped, and duplicate IDs keep the
lexicographically greatest text. Empty input yields no rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
