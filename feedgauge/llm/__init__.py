"""Operators that turn a raw corpus into training data for language models.

* Filtering and deduplication: ``quality``, ``language_model``, ``minhash`` and ``embedding_dedup``.
* Cleaning: ``pii`` and ``secret_scan``.
* Dataset assembly: ``mixing`` and ``packing``.
* Extraction and search: ``warc`` extracts text and metadata from crawls, and ``knn_join`` searches embeddings.

``queries`` runs each operator on a directory of tables. Documents have ``doc_id`` and ``text`` columns; vectors have
``vec_id`` and ``embedding``. Operators read only the columns they specify, so extra columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
