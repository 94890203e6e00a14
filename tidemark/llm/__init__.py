"""Corpus preparation for training language models: filters, de-duplication,
decontamination, mixing, scoring and token files over a ``documents`` table.

The functions that run inside tasks are shipped with each job, so executors
need numpy and pyarrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
