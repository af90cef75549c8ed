"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise, all operators handle edge cases the same way:

- each input row produces one output row, so duplicates are kept and empty input gives empty output;
- null text is treated as an empty string, and long texts are never truncated;
- a null ``doc_id`` sorts last, and rows with equal ids tie, so neither precedes the other;
- other columns are passed through, except that a result column replaces one of the same name.
"""

from pyspark import cloudpickle

import cartwheel

# Pickle the package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(cartwheel)
