"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames; ``queries`` binds the operators
to the tables of a data folder.  The functions that run in Python workers are
shipped with the tasks, so executors need only the listed libraries.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
