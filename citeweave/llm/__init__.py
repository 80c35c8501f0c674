"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Every operator accepts nulls in any
column, duplicate rows and empty tables, and documents how it handles them. Extra columns are ignored or passed
through, and an output column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only numpy, pyarrow, xxhash and tiktoken installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
