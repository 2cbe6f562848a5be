"""briefkit: a media-and-analytics brief built as Spark DataFrame jobs.

The library turns nested web-analytics events into period-over-period
rankings, filters and summarises landed news articles, derives report
cadences from reader replies, and assembles the daily brief per subscriber.

Modules:
    schemas     declared input schemas (nothing is inferred)
    config      where jobs keep state: the cluster's shared checkpoint folder
    functions   Column expressions (JVM-side) and the two mail-decoding UDFs
    sources     readers for the landed tables, JSON payloads and shard loads
    operators   DataFrame -> DataFrame building blocks
    plans       whole jobs over a folder of tables (one function per report)
    streaming   incremental versions of the jobs with checkpointed progress
"""

__all__ = ["schemas", "config"]
