"""Operators that prepare a text corpus for training language models.

Input DataFrames use standard column names: ``doc_id`` and ``text`` for documents; ``page_id``, ``url`` and ``html``
for web pages; and ``vec_id`` and ``embedding`` for embeddings. IDs are integers. A *word* is a sequence of
characters other than ASCII whitespace. :mod:`tillwright.llm.queries` applies each operator to a data directory.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only NumPy, PyArrow, xxhash and zstandard.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
