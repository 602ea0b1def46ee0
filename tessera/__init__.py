"""tessera: a PySpark analytics library for the everyday data-science workflow.

Loading, profiling and cleaning tables; filtering, joining and aggregating them;
descriptive statistics and hypothesis tests; chart-ready summaries; feature
preparation; and fitting, tuning and evaluating models -- all as Spark DataFrame
jobs that partition, shuffle and scale with the data.

Layout:
    tessera.sources    -- readers, writers and catalog tables
    tessera.functions  -- Column-level helpers (text, dates, arrays, distributions)
    tessera.operators  -- DataFrame -> DataFrame building blocks
    tessera.plans      -- named end-to-end jobs over the domain tables
    tessera.streaming  -- Structured Streaming versions of incremental jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python UDFs defined in this package are shipped to executors by value, so jobs
# run on workers where the package is not installed (no --py-files needed).
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
