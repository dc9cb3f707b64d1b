"""panelcast: forecasting large panels of weekly time series on Spark.

Sub-packages:

* ``sources``   declared-schema readers, the clean sales history, writers
* ``functions`` column expressions for weekly calendars and identifiers
* ``operators`` DataFrame operators: splits, statistics, lags, grids, shares,
                metrics and profiles
* ``plans``     whole jobs over one data folder, ``job(spark, data_dir)``
* ``streaming`` incremental ingest of deliveries with Structured Streaming
* ``models``    boosted trees, per-store additive models and global networks
"""

__version__ = "0.1.0"
