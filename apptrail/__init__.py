"""apptrail: app event analytics written as Spark DataFrame and Structured Streaming jobs.

The package is organised by role:

- ``sources``: reading the warehouse tables, delimited text, blobs, JDBC and message streams.
- ``functions``: column expressions (day arithmetic, UTC formatting, JSON fields, run ids).
- ``operators``: reusable DataFrame transforms (cohorts, wide-column cells, keyed updates,
  distributed ranking, connected components, first-touch attribution).
- ``records``: binary record codecs run inside Arrow batches (protobuf wire format, Avro).
- ``plans``: the daily batch jobs built from those pieces.
- ``streaming``: the Structured Streaming jobs.

Every job function takes a ``SparkSession`` and the folder holding the input tables, and
returns a DataFrame; transforms take and return DataFrames and do no I/O.
"""

import sys as _sys

# Functions this package sends to Python workers (record decoders, stream state) are pickled
# by value, so workers need not have the package on their path.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

__all__ = ["config", "session"]
