"""motiflane: consensus-motif (median string) search over DNA lines on Spark.

Every job is a function from DataFrames (or table paths) to a DataFrame. The
heavy step, scoring all 4^k candidate motifs, runs as NumPy inside Spark
tasks; everything else is plain DataFrame code.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's code with the functions Spark sends to executors, so
# workers need no separate install.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]
__version__ = "0.1.0"
