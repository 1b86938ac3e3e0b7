"""Operators that turn crawled pages and documents into training data for language models.

The modules are independent of the rating reports. Functions that run inside tasks are
shipped with them, so executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
