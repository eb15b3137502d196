"""Operators that prepare text corpora for training language models, and the jobs that run them.

Functions of this package that run inside Spark tasks are sent along with each job, so executors
need numpy, pyarrow and the text libraries, but no copy of the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
