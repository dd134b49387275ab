"""Operators that prepare a text corpus for training language models.

They take a DataFrame with a long `doc_id` and a string `text`. Other columns are ignored or passed through.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need numpy and pyarrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
