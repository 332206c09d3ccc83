"""Prepare text corpora for language models: scoring, filtering, deduplication, decontamination and tokenization.

The operators take documents as a DataFrame with a bigint ``doc_id`` and a string ``text``, or as a single text column.
All other columns are ignored, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
