"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames;
:mod:`transitlake.llm.queries` applies them to a folder of corpus tables.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so the library has
# to be installed on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
