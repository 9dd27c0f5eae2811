"""trendwise: sliding-window trending-item analytics on Apache Spark.

The library turns clickstream events (``user_id, item_id, category_id,
behavior, epoch_s``) into per-window item counts and top-N leaderboards, in
batch or with Structured Streaming, through the DataFrame API and Spark SQL.

Packages:

* :mod:`trendwise.functions` - column expressions (line parsing, time, text).
* :mod:`trendwise.sources` - table readers and the line / Kafka ingest jobs.
* :mod:`trendwise.operators` - sliding counts, rankings, changelogs, sketches.
* :mod:`trendwise.plans` - one ``(spark, folder)`` function per published query.
* :mod:`trendwise.streaming` - streaming counts, rankings, ingest and sinks.
"""

from trendwise.settings import WindowSpec, DEFAULT_WINDOWS

__all__ = ["WindowSpec", "DEFAULT_WINDOWS"]
