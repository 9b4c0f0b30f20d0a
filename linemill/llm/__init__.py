"""Operators that turn a table of documents into training data for language models.

A *documents* table has ``doc_id`` and ``text`` columns; some operators also read ``source`` or
``lang``. Unless an operator documents otherwise:

- null text is treated as empty, and invalid UTF-8 bytes as U+FFFD;
- every row is a document, so duplicate rows, duplicate ids and null ids each get their own result;
- other columns are never read or overwritten, regardless of their names;
- empty input produces empty output.

No other part of the library imports this package. Its task functions are pickled by value for the
executors, so they must import individual names, not modules, from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
