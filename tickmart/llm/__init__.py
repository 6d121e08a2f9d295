"""Operators that turn a corpus of documents and embeddings into training data.

Documents have an integer ``doc_id`` and a ``text``. Vectors have a ``vec_id`` and an
``embedding``. Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import tickmart

# Serialize library code with each task, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(tickmart)
