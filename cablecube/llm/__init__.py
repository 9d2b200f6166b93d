"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``,
``source``, ...) or web pages, and the job that applies it to a source folder.

Functions that run on executors travel there with their code, so the executors
need Python and the libraries used, but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
