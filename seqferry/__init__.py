"""seqferry: ingest and reconcile sequencer run folders with Spark.

Source listings, checksum manifests, path rules, the archive catalog and its
attributes are all DataFrames.  The operators decide which runs are ready,
which files belong to them and what differs at the destination; the plans
copy and verify those files and record the outcome of each run.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run on executors (file writers, copiers, stream batch
# handlers) are shipped by value, so executors need no installed copy of
# this package; only pyspark, pandas and pyarrow must be present there.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
