"""Spark jobs that compute sessions, fluxes and emission reports from automated gas chambers."""

import sys

from pyspark import cloudpickle

from lidwise.operators.closures import Closures
from lidwise.sinks.store import Store
from lidwise.sources.tables import Trial, load_readings

__all__ = ["Closures", "Store", "Trial", "load_readings"]

# Pickle task functions by value so that this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
