"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Nothing else in
the library depends on this package.
"""

from pyspark import cloudpickle

import trailmill

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(trailmill)
