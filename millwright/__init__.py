"""millwright: a PySpark warehouse and analytics library for machine-tool plant data.

It loads the plant's source tables (machines, state intervals, state observations
with XML telemetry, products made, environment readings) into a layered warehouse,
cleans them, computes utilisation, production-time and environment indicators,
turns telemetry into model features and trains and applies an alarm classifier.

Every transformation is a DataFrame -> DataFrame function built from Spark's own
operators, so Catalyst can push filters and projections into the scans and choose
the joins; I/O happens only at the edges (``millwright.sources``).
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# The few Arrow-batched Python functions (pandas UDFs, grouped maps) are
# serialised with their code, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
