"""orderlens: retail job-order fulfilment analytics on Spark.

Subpackages: ``sources`` (typed scans, database reads), ``functions`` (column
helpers), ``operators`` (report building blocks and remote lookups), ``plans``
(the jobs), ``sinks`` (file and workbook writers) and ``streaming`` (stream jobs).
"""

__version__ = "0.1.0"
