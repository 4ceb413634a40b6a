"""panelcast: feature engineering and forecasting for panels of many time series on Spark.

The package is a set of DataFrame -> DataFrame operators (``operators``), column
expressions (``functions``), readers and writers (``sources``), end-to-end jobs that
chain them (``plans``) and Structured Streaming jobs that keep their results current
(``streaming``).
"""

import sys

from panelcast.spec import DEFAULT_SPEC, PanelSpec

# Python functions that run on executors (Pandas UDFs) are shipped by value, so the
# executors need not have this package installed.
try:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

__all__ = ["PanelSpec", "DEFAULT_SPEC"]
