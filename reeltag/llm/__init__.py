"""Operators that prepare text corpora for training language models.

All operators handle edge cases as follows; their docstrings cover any additional cases:

* Documents are rows of ``doc_id`` and ``text``. Other columns are ignored, regardless of name.
* Null text is treated as empty. Long texts are never truncated.
* Null IDs are passed through and rank last when IDs are used to choose between rows.
* Duplicate rows are treated as separate documents, and each gets its own output row.
* Empty input produces an empty result with the standard output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
