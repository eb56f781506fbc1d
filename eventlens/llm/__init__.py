"""Text corpus preprocessing for LLM training: filtering, deduplication, privacy, tokenization and search.

Text operators accept any DataFrame with ``doc_id BIGINT`` and ``text STRING``. Other columns are ignored, or
passed through unchanged by operators that return documents. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
