"""Jobs over the users change topic: history, point-in-time state, replica
summaries and change statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.keys import uuid_key
from tidemark.operators.changes import apply_changes, state_as_of
from tidemark.operators.envelope import USERS_FIELDS, users_row
from tidemark.operators.ordered import Scan, ordered_scan
from tidemark.operators.quality import tag_change_records, write_split
from tidemark.operators.envelope import USERS_IMAGE
from tidemark.session import new_run_dir
from tidemark.plans.common import (
    USERS_TOPIC,
    epoch_ms,
    topic_changes,
    topic_records,
    users_changes,
)

# Fields compared between consecutive versions of a users row.
COMPARED_USER_FIELDS = ["email", "name", "created_at", "updated_at", "provider", "uid", "admin",
                        "country", "educational_institute", "subscribed", "locale", "timezone"]


def user_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 history: one row per version of a user with its validity interval.

    Each non-delete change opens a version valid from its source time until
    the id's next change of any kind; a delete closes the open version.
    """
    # The scan shuffles and stores whole rows, so they carry only what the history shows.
    ch = users_changes(spark, base_dir).select(*users_row("image"), "_seq", "_ts", (F.col("_op") != "d").alias("_opens"))
    scanned = ordered_scan(ch, ["id"], ["_seq"], Scan(next=["_ts"], position="_opens"))
    versions = scanned.where("_opens")
    return versions.select(
        *USERS_FIELDS,
        F.col("_pos").cast("bigint").alias("version"),
        F.col("_seq").alias("lsn"),
        F.col("_ts").alias("valid_from"),
        F.col("_next._ts").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )


def users_as_of(spark: SparkSession, base_dir: str, as_of: str = "2026-03-15 00:00:00") -> DataFrame:
    """The users table as it stood at ``as_of`` (UTC), from the change log."""
    ch = users_changes(spark, base_dir, distinct=False).select("id", "_seq", "_op", "_ts_ms", "image")
    state = state_as_of(ch, ["id"], F.lit(epoch_ms(as_of)), time_col="_ts_ms")
    return state.select("id", F.col("_seq").alias("as_of_lsn"), F.col("image.email").alias("email"),
                        F.col("image.name").alias("name"), F.col("image.country").alias("country"),
                        F.col("image.locale").alias("locale"),
                        F.col("image.subscribed").alias("subscribed"))


def user_field_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per users field, how many updates compared it with the previous version
    and how many of those changed it."""
    ch = users_changes(spark, base_dir).select("id", "_seq", "_op", "after")
    scanned = ordered_scan(ch, ["id"], ["_seq"], Scan(prev=["_op", "after"]))
    compared = scanned.where((F.col("_op") == "u") & F.col("_prev").isNotNull()
                             & (F.col("_prev._op") != "d"))
    aggs = [F.count(F.lit(1)).alias("updates")]
    for f in COMPARED_USER_FIELDS:
        differs = ~F.col(f"after.{f}").eqNullSafe(F.col(f"_prev.after.{f}"))
        aggs.append(F.sum(F.when(differs, 1).otherwise(0)).alias(f))
    totals = compared.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}`" for f in COMPARED_USER_FIELDS)
    return totals.selectExpr(f"stack({len(COMPARED_USER_FIELDS)}, {stack}) AS (field, changed)",
                             "updates").select(
        "field", F.col("updates").cast("bigint").alias("updates"),
        F.coalesce(F.col("changed"), F.lit(0)).cast("bigint").alias("changed"))


def deleted_users_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deletes counted by the country of the user's last image before the delete.

    Delete events carry only the key, so the country comes from the latest
    earlier non-delete change of the same id.
    """
    ch = users_changes(spark, base_dir).select(
        "id", "_seq", "_op",
        F.when(F.col("_op") != "d", F.struct(F.col("after.country").alias("country")))
        .alias("_last_image"))
    scanned = ordered_scan(ch, ["id"], ["_seq"], Scan(last_non_null="_last_image"))
    deletes = scanned.where(F.col("_op") == "d")
    return (deletes.groupBy(F.col("_last_before.country").alias("country"))
            .agg(F.count(F.lit(1)).alias("deletions")))


def current_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live users replica: per id the greatest-lsn change unless a delete."""
    ch = users_changes(spark, base_dir, distinct=False).select("id", "_seq", "_op", "image")
    return apply_changes(ch, ["id"])


def replica_counts_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users, subscribers and admins per country in the current replica."""
    live = current_users(spark, base_dir)
    return live.groupBy(F.col("image.country").alias("country")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("image.subscribed"), 1)).alias("subscribed"),
        F.count(F.when(F.col("image.admin"), 1)).alias("admins"))


def unwrap_user_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every users change record as a typed change row, replays included."""
    ch = topic_changes(spark, base_dir, USERS_TOPIC, USERS_IMAGE)
    rows = ch.select(*users_row("image"), "_op", "_seq", "_ts", "_table",
                     F.col("partition").alias("_partition"), F.col("offset").alias("_offset"))
    # Repeated copies of a record are dropped after parsing, so only the
    # typed row, not the raw value, is shuffled.
    return rows.dropDuplicates(["_partition", "_offset"])


def validate_user_records(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """Users records set aside as unreadable or keyless, with reason and raw text.

    The new folder ``run`` (by default one under the shared folder) receives
    the valid records unchanged and the quarantined ones; see
    :func:`tidemark.operators.quality.write_split`.
    """
    recs = topic_records(spark, base_dir, USERS_TOPIC).where(F.col("value").isNotNull())
    tagged = tag_change_records(recs).select(*recs.columns, "reason", "raw_text")
    rejected = write_split(tagged.withColumn("raw_text", F.when(F.col("reason").isNotNull(), F.col("raw_text"))),
                           F.col("reason").isNotNull(), run or new_run_dir(spark, "validate_user_records"))
    return rejected.select("partition", "offset", "reason", "raw_text").dropDuplicates(["partition", "offset"])


def latest_user_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last change of every users key by source position, deletes kept."""
    ch = users_changes(spark, base_dir, distinct=False)
    return ch.groupBy("id").agg(
        F.max("_seq").alias("last_lsn"),
        F.max_by(F.struct("_op", "offset"), F.struct("_seq", -F.col("offset"))).alias("_last"),
        F.count_distinct("_seq").alias("changes"),
    ).select("id", "last_lsn", F.col("_last._op").alias("last_op"),
             F.col("_last.offset").alias("last_offset"), "changes")


def stable_user_uuid(spark: SparkSession, base_dir: str, namespace: str = "users") -> DataFrame:
    """A replay-stable UUID for every users key."""
    ids = users_changes(spark, base_dir, distinct=False).select("id").distinct()
    return ids.select("id", uuid_key("id", namespace).alias("uuid_key"))


def users_net_change_between(spark: SparkSession, base_dir: str,
                             t1: str = "2026-03-08 00:00:00",
                             t2: str = "2026-03-22 00:00:00") -> DataFrame:
    """Net create, update and delete events between the states at t1 and t2.

    Both states come out of one grouped pass: each is a ``max_by`` over the
    changes stamped at or before its moment.
    """
    ch = users_changes(spark, base_dir, distinct=False)
    m1, m2 = epoch_ms(t1), epoch_ms(t2)
    st = ch.groupBy("id").agg(
        F.max_by(F.struct("_seq", "_op"), F.when(F.col("_ts_ms") <= m1, F.col("_seq"))).alias("s1"),
        F.max_by(F.struct("_seq", "_op"), F.when(F.col("_ts_ms") <= m2, F.col("_seq"))).alias("s2"))
    live1 = F.col("s1").isNotNull() & (F.col("s1._op") != "d")
    live2 = F.col("s2").isNotNull() & (F.col("s2._op") != "d")
    out = st.select(
        "id",
        F.when(live1 & ~live2, "d").when(~live1 & live2, "c").otherwise("u").alias("_op"),
        F.when(live1, F.col("s1._seq")).alias("from_lsn"),
        F.when(live2, F.col("s2._seq")).alias("to_lsn"))
    return out.where(F.col("from_lsn").isNotNull() | F.col("to_lsn").isNotNull()).where(
        ~F.col("from_lsn").eqNullSafe(F.col("to_lsn")))


# Reference SQL (DuckDB, over views named after the stored tables) for jobs
# above; the tests compare them.  USERS_CHANGES_CTE reads the users topic's
# change envelopes (bare or under "payload") with DuckDB's JSON functions.
USERS_CHANGES_CTE = """
WITH t AS (
  SELECT "partition", "offset", try(decode(value)) AS txt
  FROM topic_records WHERE topic = 'postgres.public.users' AND value IS NOT NULL
), j AS (
  SELECT "partition", "offset", CAST(txt AS JSON) AS v FROM t
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT'
), e AS (
  SELECT "partition", "offset",
         CASE WHEN json_exists(v, '$.payload') THEN json_extract(v, '$.payload') ELSE v END AS env
  FROM j
), c AS (
  SELECT "partition", "offset", env ->> '$.op' AS op,
         CASE WHEN env ->> '$.op' = 'd' THEN json_extract(env, '$.before')
              ELSE json_extract(env, '$.after') END AS img,
         CAST(env ->> '$.source.lsn' AS BIGINT) AS lsn,
         CAST(env ->> '$.source.ts_ms' AS BIGINT) AS ts_ms
  FROM e WHERE json_type(env) = 'OBJECT' AND env ->> '$.op' IN ('r', 'c', 'u', 'd')
), changes AS (
  SELECT "partition", "offset", op, lsn, ts_ms, img, CAST(img ->> '$.id' AS BIGINT) AS id
  FROM c WHERE json_type(img) = 'OBJECT' AND json_type(img, '$.id') IN ('BIGINT', 'UBIGINT')
)
"""

LATEST_USER_VERSION_SQL = USERS_CHANGES_CTE + """
, agg AS (SELECT id, max(lsn) AS last_lsn, count(DISTINCT lsn) AS changes FROM changes GROUP BY id)
SELECT a.id, a.last_lsn, arg_min(c.op, c."offset") AS last_op, min(c."offset") AS last_offset, a.changes
FROM agg a JOIN changes c ON c.id = a.id AND c.lsn = a.last_lsn
GROUP BY a.id, a.last_lsn, a.changes
"""

REPLICA_COUNTS_BY_COUNTRY_SQL = USERS_CHANGES_CTE + """
, last AS (SELECT id, arg_max(op, lsn) AS op, arg_max(img, lsn) AS img FROM changes GROUP BY id)
SELECT img ->> '$.country' AS country, count(*) AS users,
       count(*) FILTER (WHERE json_extract(img, '$.subscribed') = 'true'::JSON) AS subscribed,
       count(*) FILTER (WHERE json_extract(img, '$.admin') = 'true'::JSON) AS admins
FROM last WHERE op <> 'd' GROUP BY 1
"""

# 2026-03-15 00:00 UTC in epoch milliseconds.
USERS_AS_OF_SQL = USERS_CHANGES_CTE + """
, last AS (SELECT id, arg_max(op, lsn) AS op, max(lsn) AS lsn, arg_max(img, lsn) AS img
           FROM changes WHERE ts_ms <= 1773532800000 GROUP BY id)
SELECT id, lsn AS as_of_lsn, img ->> '$.email' AS email, img ->> '$.name' AS name,
       img ->> '$.country' AS country, img ->> '$.locale' AS locale,
       CAST(img ->> '$.subscribed' AS BOOLEAN) AS subscribed
FROM last WHERE op <> 'd'
"""

# 2026-03-08 and 2026-03-22 00:00 UTC in epoch milliseconds.
USERS_NET_CHANGE_BETWEEN_SQL = USERS_CHANGES_CTE + """
, s1 AS (SELECT id, arg_max(op, lsn) AS op, max(lsn) AS lsn FROM changes
         WHERE ts_ms <= 1772928000000 GROUP BY id),
s2 AS (SELECT id, arg_max(op, lsn) AS op, max(lsn) AS lsn FROM changes
       WHERE ts_ms <= 1774137600000 GROUP BY id),
l1 AS (SELECT id, lsn FROM s1 WHERE op <> 'd'),
l2 AS (SELECT id, lsn FROM s2 WHERE op <> 'd')
SELECT coalesce(l1.id, l2.id) AS id,
       CASE WHEN l1.id IS NULL THEN 'c' WHEN l2.id IS NULL THEN 'd' ELSE 'u' END AS _op,
       l1.lsn AS from_lsn, l2.lsn AS to_lsn
FROM l1 FULL OUTER JOIN l2 ON l1.id = l2.id
WHERE l1.lsn IS DISTINCT FROM l2.lsn
"""

STABLE_USER_UUID_SQL = USERS_CHANGES_CTE + """
SELECT id, regexp_replace(md5('users:' || CAST(id AS VARCHAR)),
                          '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\\1-\\2-\\3-\\4-\\5') AS uuid_key
FROM (SELECT DISTINCT id FROM changes)
"""

USER_HISTORY_SCD2_SQL = USERS_CHANGES_CTE + """
, d AS (SELECT DISTINCT ON (id, lsn) id, lsn, op, ts_ms, img FROM changes),
w AS (SELECT *, lead(ts_ms) OVER (PARTITION BY id ORDER BY lsn) AS nxt,
             sum(CASE WHEN op <> 'd' THEN 1 ELSE 0 END)
               OVER (PARTITION BY id ORDER BY lsn ROWS UNBOUNDED PRECEDING) AS version
      FROM d)
SELECT id, img ->> '$.email' AS email, img ->> '$.name' AS name,
       make_timestamp(CAST(img ->> '$.created_at' AS BIGINT)) AS created_at,
       make_timestamp(CAST(img ->> '$.updated_at' AS BIGINT)) AS updated_at,
       img ->> '$.provider' AS provider, img ->> '$.uid' AS uid,
       CAST(img ->> '$.admin' AS BOOLEAN) AS admin, img ->> '$.country' AS country,
       img ->> '$.educational_institute' AS educational_institute,
       CAST(img ->> '$.subscribed' AS BOOLEAN) AS subscribed, img ->> '$.locale' AS locale,
       CAST(version AS BIGINT) AS version, lsn, make_timestamp(ts_ms * 1000) AS valid_from,
       make_timestamp(nxt * 1000) AS valid_to, nxt IS NULL AS is_current
FROM w WHERE op <> 'd'
"""

DELETED_USERS_BY_COUNTRY_SQL = USERS_CHANGES_CTE + """
, d AS (SELECT DISTINCT ON (id, lsn) id, lsn, op, img FROM changes),
w AS (SELECT *, last_value(CASE WHEN op <> 'd' THEN lsn END IGNORE NULLS)
                  OVER (PARTITION BY id ORDER BY lsn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS image_lsn
      FROM d),
img AS (SELECT d.id, d.lsn, d.img ->> '$.country' AS country FROM d WHERE d.op <> 'd')
SELECT i.country, count(*) AS deletions
FROM w LEFT JOIN img i ON i.id = w.id AND i.lsn = w.image_lsn
WHERE w.op = 'd' GROUP BY i.country
"""
