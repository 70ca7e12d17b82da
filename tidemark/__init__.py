"""tidemark: change-data synchronisation and log analytics on Spark.

The package turns the raw records of a change log (a Kafka-style topic with
``key``, ``value``, ``topic``, ``partition``, ``offset`` and ``timestamp``
columns) into typed change rows, keyed replicas, running totals, archives and
audit reports.  Every operator is a plain function over DataFrames, so the
same code runs on a batch read of stored records and inside a Structured
Streaming ``foreachBatch``.
"""

__version__ = "0.1.0"
