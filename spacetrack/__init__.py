"""Storage-capacity analytics on Spark.

The package tracks disk-group and file capacity over time: it rebuilds file
inventories from the alias tree, keeps a validated capture history, produces
daily reports and CSV exports, forecasts used space and estimates fill dates.
Every job is a DataFrame plan; I/O happens only in ``sources`` and in the
writing steps of ``plans`` and ``streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
