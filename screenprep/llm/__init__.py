"""Preparing text corpora for language models: cleaning, deduplication, mixing and formatting.

Functions of this package that run in Python tasks travel with the task, so
executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
