"""Operators for preparing text, web captures and embeddings as training data.

Every operator takes DataFrames and returns DataFrames; the query functions in
:mod:`agora.llm.queries` apply them to whole tables. Intermediate tables are
checkpointed in the folder named by ``spark.checkpoint.dir``, so a job survives
lost executors.
"""

import sys

from pyspark import cloudpickle

# The code that runs in Python tasks travels with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
