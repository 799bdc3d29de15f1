"""Product analytics for the feed and messenger event logs of a social app, on Apache Spark.

Package layers, from lowest to highest:

* ``functions``: column expressions.
* ``sources`` and ``sinks``: readers for event logs, and writers for tables and messages.
* ``operators`` and ``models``: DataFrame transformations.
* ``jobs`` and ``streaming``: restartable batch and streaming jobs that persist their results.
* ``plans``: built-in analyses that take a SparkSession and a directory of tables.

The optional ``llm`` subpackage prepares text corpora. No other layer depends on it.
"""

__version__ = "0.1.0"
