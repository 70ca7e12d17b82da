"""Typed tables for every table of a source database, whose columns follow the source.

The rows of each source table are kept by key as exact JSON text, next to a
list of the kinds of values that each column ever had.  Typed tables are
written from both: a column that appears or widens gives all rows the new
type, old ones too, and the result doesn't depend on how the log was cut into
micro-batches.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.wire import mark_fractions, unmark
from tidemark.operators.envelope import parse_changes
from tidemark.session import join_path
from tidemark.sources.files import list_folder
from tidemark.streaming.pipelines import synced_tables
from tidemark.streaming.runner import BatchSink
from tidemark.streaming.tables import KeyedTable

COLUMN_KINDS = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
                             T.StructField("kinds", T.ArrayType(T.StringType())), T.StructField("_batch", T.LongType())])


def value_kind(kind: Column) -> Column:
    """boolean, bigint, double or string, from the type of a variant; null for a JSON null."""
    return (F.when(kind == "VOID", F.lit(None).cast("string")).when(kind == "BOOLEAN", "boolean").when(kind == "BIGINT", "bigint")
            .when(kind.isin("DOUBLE", "DECIMAL"), "double").otherwise("string"))


def column_type(kinds: Column) -> Column:
    """The narrowest type that holds all kinds of values of a column; string without any."""
    one = F.size(kinds) == 1
    numbers = (F.size(kinds) > 0) & F.forall(kinds, lambda k: k.isin("bigint", "double"))
    return F.when(one, kinds[0]).when(numbers, "double").otherwise("string")


def stored_names(columns: list[str]) -> list[str]:
    """Names for a file's columns: a column whose name differs only in case from an earlier one gets a number."""
    seen: dict[str, int] = {}
    out = []
    for name in columns:
        n = seen[name.lower()] = seen.get(name.lower(), 0) + 1
        out.append(name if n == 1 else f"{name}__{n}")
    return out


@dataclass(frozen=True)
class TypedTables:
    """The typed tables in a run folder."""

    run: str

    @property
    def rows(self) -> KeyedTable:
        return synced_tables(join_path(self.run, "tables"))

    @property
    def columns(self) -> KeyedTable:
        """The kinds of values seen in each column of each table, superseded rows included."""
        return KeyedTable(join_path(self.run, "columns"), COLUMN_KINDS, ("table_name", "column_name"), ("_batch",), deleted="false")

    def sink(self) -> BatchSink:
        """Upsert each change's row by table and id, and note what its columns hold."""
        def sink(batch: DataFrame, batch_id: int) -> None:
            ch = parse_changes(batch, T.StringType(), keep=())
            ch = ch.where(F.col("_is_change") & F.col("id").isNotNull()).select(
                F.col("_table_name").alias("table_name"), "id", F.col("_seq").alias("last_lsn"), F.col("_op").alias("last_op"),
                F.col("after").alias("row_json")).persist()
            try:
                self.rows.write(ch, batch_id)
                # Variants tell the types of numbers but not always their exact texts, which aren't needed here.
                members = F.map_entries(F.try_variant_get(F.try_parse_json("row_json"), "$", "map<string,variant>"))
                # Few rows leave each task: one for each column and type, and types are only named after that.
                found = ch.select("table_name", F.inline(members).alias("column_name", "value")).select(
                    "table_name", "column_name", F.substring_index(F.substring_index(F.schema_of_variant("value"), "<", 1), "(", 1).alias("type")).distinct()
                seen = found.select("table_name", "column_name", value_kind(F.col("type")).alias("kind")).unionByName(
                    self.columns.read(batch.sparkSession, before=batch_id).select("table_name", "column_name", F.explode_outer("kinds").alias("kind")))
                self.columns.write(seen.groupBy("table_name", "column_name").agg(
                    F.array_sort(F.collect_set("kind")).alias("kinds"), F.lit(batch_id).cast("bigint").alias("_batch")), batch_id)
            finally:
                ch.unpersist()
        return sink

    def schemas(self, spark: SparkSession) -> dict[str, list[tuple[str, str]]]:
        """(column, type) of every table, in order of names."""
        found = self.columns.read(spark).select("table_name", "column_name", column_type(F.col("kinds"))).collect()  # a row for each column
        out: dict[str, list[tuple[str, str]]] = {}
        for table, column, kind in sorted(tuple(r) for r in found):
            out.setdefault(table, []).append((column, kind))
        return out

    def publish(self, spark: SparkSession) -> None:
        """Write the current rows of every table under its current types, each into a new folder."""
        for table, columns in self.schemas(spark).items():
            rows = self.rows.read(spark, where=F.col("table_name") == table)
            texts = rows.select(F.from_json(mark_fractions("row_json"), "map<string,string>").alias("_row"))
            typed = [unmark(F.col("_row")[name]).cast(kind).alias(stored) for (name, kind), stored in zip(columns, stored_names([c for c, _ in columns]), strict=True)]
            n = len(list_folder(spark, self.folder(table)))
            texts.select(*typed).write.mode("errorifexists").parquet(f"{self.folder(table)}/{n:09d}-{uuid.uuid4().hex}")

    def folder(self, table: str) -> str:
        return join_path(self.run, "typed", table)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """A typed table as last published completely."""
        folder = self.folder(table)
        done = [name for name in list_folder(spark, folder) if "_SUCCESS" in list_folder(spark, f"{folder}/{name}")]
        return spark.read.parquet(f"{folder}/{done[-1]}")

    def report(self, spark: SparkSession) -> DataFrame:
        """One row per table and column: its type, the table's rows and how many of them have a value there."""
        parts = []
        for table, columns in self.schemas(spark).items():
            stored = self.read(spark, table).toDF(*(f"c{i}" for i in range(len(columns))))
            counts = stored.agg(F.count(F.lit(1)).alias("rows"), *(F.count(c).alias(c) for c in stored.columns))
            cells = F.array(*(F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), F.lit(kind).alias("column_type"),
                                       F.col("rows"), F.col(f"c{i}").alias("filled")) for i, (name, kind) in enumerate(columns)))
            parts.append(counts.select(F.inline(cells)))
        out = spark.createDataFrame([], "table_name string, column_name string, column_type string, rows long, filled long")
        for part in parts:
            out = out.unionByName(part)
        return out
