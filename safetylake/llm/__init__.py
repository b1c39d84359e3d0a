"""Operators that prepare a text corpus for training a language model: cleaning, filtering, mixing and packing.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle worker code by value so it is serialised with each task and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
