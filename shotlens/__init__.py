"""shotlens: Spark-native analytics for injection-moulding shot data.

One row is one *shot* (one moulding cycle of one machine). The package ingests
and cleans shots and telemetry, reports product rankings and sensor
statistics, cuts series into production runs and windows, labels likely
defects without ground truth, trains and applies anomaly detectors, rates
labelled sets with classifier grids and forecasts barrel temperatures.

Every operator is a function from DataFrame to DataFrame with a ``keys``
argument, so one job covers a whole fleet of factories and machines.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers (the Arrow kernels of the detectors)
# are shipped by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["schema", "session"]
