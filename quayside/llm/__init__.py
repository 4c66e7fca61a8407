"""Preparing text corpora for training language models, as Spark jobs.

Every operator takes a DataFrame of documents (or vectors) and returns a new
one; the functions of ``(spark, folder)`` apply it with production settings to
the ``documents`` or ``embeddings`` table of a folder.

Code that runs in Python workers travels with its job, so the package needs to
be installed only where the job is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
