"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. See this directory's ``README.md`` for details.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
