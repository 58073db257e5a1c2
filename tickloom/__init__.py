"""Market-microstructure research on Apache Spark.

Ingests raw exchange messages into tick stores, aggregates ticks into labelled bars, and trains
direction models on the bars, evaluating them net of fees and spread. A *series* is one
``(exchange, symbol)`` pair.
"""

import sys

from pyspark import cloudpickle

from tickloom.settings import SERIES, BarSpec, Fees, Folds, Gates

# Pickle this package by value so the few functions that run in Python workers are serialized with
# the job, and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["SERIES", "BarSpec", "Fees", "Folds", "Gates"]
