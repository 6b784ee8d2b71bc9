"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames, with a function of
``(spark, source_dir)`` that applies it to the tables of a folder.  Operators
only select the columns they are told to use, so other columns of the input
may have any names.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors carry their code along, so a cluster needs
# no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
