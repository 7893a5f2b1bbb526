"""Operators that turn a corpus of raw documents into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Nothing else in the library depends on this
subpackage. Executor-side helpers are pickled by value and shipped with each task, so executors need NumPy, PyArrow and
``tokenizers``, but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
