"""adspark: advertising-report pipeline on Spark DataFrames.

The package turns landed advertising API extracts (insight pages, entity
snapshots, extract requests and their failures, a raw delivery event log)
into typed report tables and the roll-ups built on them. Every job is a
function that takes a SparkSession and paths and returns a DataFrame; the
work itself is plain DataFrame / SQL so Catalyst plans it.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run in Python workers (pandas UDFs, the
# API reader, the streaming state function) are shipped by value, so
# executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
