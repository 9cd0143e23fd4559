"""salelift: Spark jobs for product price histories, sale episodes and review growth.

The library turns raw scraped prices, review logs, store payloads and crawled pages
into cleaned tables, sale episodes, genre price reports and per-cohort models.  Every
function takes and returns Spark DataFrames, so jobs compose with ``df.transform`` and
scale with the cluster.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# The few Python-side operators (Arrow batches in mapInPandas/applyInPandas) are shipped
# to executors by value, so executors do not need this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["session"]
