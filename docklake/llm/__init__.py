"""Operators that prepare text corpora for training language models. The rest of the library does not depend on them.

Operators that add columns to their input overwrite any column of the same name and leave all others unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
