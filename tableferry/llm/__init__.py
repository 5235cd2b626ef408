"""Corpus preparation for language model training.

Filtering: :mod:`.quality_rules`, :mod:`.line_quality` and :mod:`.urls`.
Deduplication: :mod:`.near_duplicates` and :mod:`.substrings`.
Composition and layout: :mod:`.mixing`, :mod:`.packing`, :mod:`.sharding` and :mod:`.chat`.
Search: :mod:`.neighbours`.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Other columns are allowed, but
an operator's output columns replace input columns of the same name. :mod:`.jobs` applies the
operators to a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
