"""Publishing a micro-batch to a database table with a merge by key.

Each batch is written to a staging table with Spark's JDBC writer (one
connection per task, batched inserts), then one ``MERGE`` statement run on
the driver applies it: rows whose key exists are updated, new keys are
inserted, and rows flagged as removed are deleted.  Totals are written as
absolute values, so a replayed batch leaves the table as it was.
Needs the database's JDBC driver and a database that supports ``MERGE``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tidemark.streaming.runner import BatchSink


def standard_quote(name: str) -> str:
    """A column name in double quotes, as the SQL standard writes it."""
    escaped = name.replace('"', '""')
    return f'"{escaped}"'


def merge_statement(target: str, staging: str, key: list[str], columns: list[str],
                    delete_flag: str | None = None, quote: Callable[[str], str] = standard_quote) -> str:
    """The ``MERGE`` that applies a staging table.

    Spark creates the staging table with quoted column names, so they are
    quoted here too: otherwise a database that folds the case of plain names
    doesn't find a column like ``productID``.
    """
    pairs = [(f"t.{quote(k)}", f"s.{quote(k)}") for k in key]
    on = " AND ".join(f"({t} = {s} OR ({t} IS NULL AND {s} IS NULL))" for t, s in pairs)
    sets = ", ".join(f"{quote(c)} = s.{quote(c)}" for c in columns if c not in key)
    cols = ", ".join(quote(c) for c in columns)
    vals = ", ".join(f"s.{quote(c)}" for c in columns)
    parts = [f"MERGE INTO {target} t USING {staging} s ON ({on})"]
    if delete_flag:
        parts.append(f"WHEN MATCHED AND s.{quote(delete_flag)} THEN DELETE")
    parts.append(f"WHEN MATCHED THEN UPDATE SET {sets}")
    insert_guard = f" AND NOT s.{quote(delete_flag)}" if delete_flag else ""
    parts.append(f"WHEN NOT MATCHED{insert_guard} THEN INSERT ({cols}) VALUES ({vals})")
    return " ".join(parts)


def jdbc_merge_sink(url: str, target: str, key: list[str], properties: dict[str, str],
                    delete_flag: str | None = None, batch_size: int = 10_000) -> BatchSink:
    """A ``foreachBatch`` sink that merges each batch into ``target`` by ``key``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        staging = f"{target}_staging"
        columns = [c for c in batch.columns if c != delete_flag]
        (batch.write.mode("overwrite").option("batchsize", str(batch_size))
              .jdbc(url, staging, properties=properties))
        jvm = batch.sparkSession.sparkContext._jvm
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)  # quotes as the writer above does
        props = jvm.java.util.Properties()
        for k, v in properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(url, props)
        try:
            stmt = conn.createStatement()
            stmt.executeUpdate(merge_statement(target, staging, key, columns, delete_flag, dialect.quoteIdentifier))
            stmt.close()
        finally:
            conn.close()
    return sink
