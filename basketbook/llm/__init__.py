"""Operators that prepare text corpora for training language models.

They take and return DataFrames. `basketbook.llm.queries` applies them to the tables in a folder.
Columns added by an operator overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
