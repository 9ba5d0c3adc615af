"""Preparing text corpora for language-model training: filtering, deduplication, formatting and mixing.

All document operators follow the same contract. They take a table with ``doc_id`` and ``text``. Null text is
treated as empty, and text is never truncated. Other columns are passed through, unless an output column of the
same name replaces them. An id identifies one text, so rows with the same id are copies of one document: they
get the same result and are never flagged as duplicates of each other. Rows with a null id are not part of the
corpus, so operators that compare documents leave them unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
