"""vendorscope: supplier shortlisting and procurement analytics on Apache Spark.

From purchase-order lines and a supplier master the library builds nine price,
delivery, volume, tenure and recency features per (supplier, item) pair,
combines them into a within-item rank score, shortlists the best suppliers of
each item, trains and compares MLlib regressors on that score, and publishes
the shortlist as a batch job or as a Structured Streaming refresh.

Sub-packages:

* ``sources``   -- declared schemas, table readers, sinks and the model store
* ``functions`` -- Column-level helpers (exact rounding, clock arithmetic, ranks)
* ``operators`` -- DataFrame-to-DataFrame building blocks
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir, ...)``
* ``streaming`` -- feed parsing, exactly-once landing and streaming refresh
"""

from vendorscope.config import AS_WRITTEN, BEST_FIRST, FEATURES, ShortlistConfig

__all__ = ["AS_WRITTEN", "BEST_FIRST", "FEATURES", "ShortlistConfig"]
