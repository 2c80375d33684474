"""Spark-native user-event lakehouse jobs.

The package turns raw topic records into a deduplicated silver table, counts
events in watermarked windows, gates batch refreshes on data-quality checks,
serves point-in-time and latest-value features, rewrites table layouts, and
evaluates alerts and SLAs over monitoring samples.  Every operator is a
``DataFrame -> DataFrame`` function planned by Catalyst; jobs in
``eventlake.plans`` wire them to tables.
"""

__version__ = "0.1.0"
