"""Preparation of text corpora for training language models: filtering, deduplication, mixing and output.

Documents are rows with an integer ``doc_id`` and a ``text``. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle worker functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
