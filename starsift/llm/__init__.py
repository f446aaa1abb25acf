"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with ``doc_id`` (BIGINT) and ``text`` columns. ``starsift.llm.queries`` runs each operator
against a data directory. Nothing else in starsift imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need numpy and pyarrow but do not need starsift installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
