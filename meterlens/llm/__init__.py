"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames and works on whole texts. The package is
pickled by value, so Python workers run its functions without having it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
