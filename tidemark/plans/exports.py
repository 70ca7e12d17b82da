"""Jobs over full exports of the source users table: the snapshot phase of
capture, the changes between two exports, and export quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.changes import capture_changes
from tidemark.operators.encode import encode_changes
from tidemark.operators.envelope import USERS_FIELDS
from tidemark.plans.common import utc_timestamp
from tidemark.sources.tables import load_table

MARCH = "2026-03-01 00:00:00"
APRIL = "2026-04-01 00:00:00"


def export_rows(spark: SparkSession, base_dir: str, at: str) -> DataFrame:
    """Distinct rows of one export (exact repeats count once)."""
    snaps = load_table(spark, base_dir, "user_snapshots")
    return snaps.where(F.col("snapshot_at") == utc_timestamp(at)).select(*USERS_FIELDS, "snapshot_at") \
        .distinct()


def snapshot_users_export(spark: SparkSession, base_dir: str, at: str = MARCH) -> DataFrame:
    """The export as snapshot change events (op ``r``), the first phase of capture."""
    rows = export_rows(spark, base_dir, at)
    return rows.select(*USERS_FIELDS, F.lit("r").alias("_op"), F.lit(0).cast("bigint").alias("_seq"),
                       F.lit("public.users").alias("_table"), F.col("snapshot_at").alias("_ts"))


def encode_snapshot_changes(spark: SparkSession, base_dir: str, at: str = MARCH,
                            prefix: str = "exportdb", partitions: int = 10) -> DataFrame:
    """The export encoded as keyed envelope records, ready for a topic."""
    snap = snapshot_users_export(spark, base_dir, at)
    row = [F.unix_micros(F.col(f)).alias(f) if f in ("created_at", "updated_at") else F.col(f)
           for f in USERS_FIELDS]
    source = F.struct(F.lit(prefix).alias("name"), F.lit("public").alias("schema"),
                      F.lit("users").alias("table"), F.lit(0).cast("bigint").alias("lsn"),
                      F.lit("true").alias("snapshot"))
    return encode_changes(snap, f"{prefix}.public.users", "id", row, source, partitions,
                          F.unix_millis("_ts"))


def capture_snapshot_changes(spark: SparkSession, base_dir: str, old_at: str = MARCH,
                             new_at: str = APRIL) -> DataFrame:
    """Create, update and delete events that turn the first export into the second."""
    old = export_rows(spark, base_dir, old_at).drop("snapshot_at")
    new = export_rows(spark, base_dir, new_at).drop("snapshot_at")
    return capture_changes(old, new, ["id"]).select(*USERS_FIELDS, "_op", "changed")


def export_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users an export holds more than once, as copies or conflicting versions."""
    snaps = load_table(spark, base_dir, "user_snapshots")
    rest = [c for c in snaps.columns if c not in ("id", "snapshot_at")]
    g = snaps.groupBy("id", "snapshot_at").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(F.struct(*rest)).alias("versions"))
    return g.where(F.col("copies") >= 2).withColumn("conflicting", F.col("versions") > 1)


def replica_export_drift(spark: SparkSession, base_dir: str, at: str = APRIL) -> DataFrame:
    """Where the users replica rebuilt from the change log disagrees with a
    full export taken at ``at``.

    The replica is the log's state at the export instant (per id the
    greatest-lsn change stamped at or before it, deletes removed); the
    comparison is :func:`capture_changes` from replica to export: ``_op`` is
    ``c`` for ids only the export holds, ``d`` for ids only the replica
    holds, ``u`` for ids whose columns differ (listed in ``changed``).
    Exports with two different rows for one id report each of them.
    """
    from tidemark.operators.changes import state_as_of
    from tidemark.operators.envelope import users_row
    from tidemark.plans.common import epoch_ms, users_changes

    ch = users_changes(spark, base_dir, distinct=False).select("id", "_seq", "_op", "_ts_ms", "image")
    replica = state_as_of(ch, ["id"], F.lit(epoch_ms(at)), time_col="_ts_ms").select(users_row("image"))
    export = export_rows(spark, base_dir, at).drop("snapshot_at")
    drift = capture_changes(replica, export, ["id"])
    return drift.select("id", "_op", "changed")


# Reference SQL (DuckDB, over views named after the stored tables) for the
# jobs above whose result plain SQL states directly; the tests compare them.

EXPORT_DUPLICATE_ROWS_SQL = """
WITH g AS (
  SELECT id, snapshot_at, count(*) AS copies
  FROM user_snapshots GROUP BY 1, 2 HAVING count(*) >= 2),
v AS (
  SELECT id, snapshot_at, count(*) AS versions FROM (
    SELECT DISTINCT * FROM user_snapshots) GROUP BY 1, 2)
SELECT g.id, g.snapshot_at, g.copies, v.versions, v.versions > 1 AS conflicting
FROM g JOIN v USING (id, snapshot_at)
"""

SNAPSHOT_USERS_EXPORT_SQL = """
SELECT DISTINCT id, email, name, created_at, updated_at, provider, uid, admin, country,
       educational_institute, subscribed, locale, 'r' AS _op, CAST(0 AS BIGINT) AS _seq,
       'public.users' AS _table, snapshot_at AS _ts
FROM user_snapshots WHERE snapshot_at = TIMESTAMPTZ '2026-03-01 00:00:00+00'
"""
