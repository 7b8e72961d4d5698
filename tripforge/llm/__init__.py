"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operation with a general interface over DataFrames; the
functions in :mod:`tripforge.llm.jobs` apply them to a dataset folder. Nothing else in
the library imports this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions of this package travel to executors with the job, so that only the
# driver needs the package installed.
register_pickle_by_value(sys.modules[__name__])
