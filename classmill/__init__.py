"""Prepare tables, then train, tune, evaluate and apply classifiers on Spark.

``functions`` holds column expressions, ``operators`` DataFrame transformations, ``sources``
readers and sinks, and ``models`` the classifiers. ``plans`` and ``streaming`` combine them into
batch and streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
