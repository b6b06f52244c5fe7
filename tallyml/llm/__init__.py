"""Operators and queries for preparing language-model training data.

Each module holds one operator on plain DataFrames with parameters; ``queries`` applies them
to whole tables of a data folder.  Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
