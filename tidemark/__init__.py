"""Tidemark: a layered market data lake on PySpark.

Landed API responses, CSV exports and exchange trades are appended to RAW, cleaned into STAGED and modelled in CURATED.
Data quality checks, dashboard datasets, analytics and machine learning models are built on those layers.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so executors can run this package's NumPy routines without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
