"""Jobs over the whole message log: reads, inventories, positions, delivery
faults, throughput and schema reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.wire import (
    is_json,
    is_utf8,
    json_is_object,
    json_object,
    utc_day,
    utc_hour,
    utf8_text,
)
from tidemark.operators.catalog import schema_catalog
from tidemark.operators.envelope import (
    SHIPMENTS_IMAGE,
    changes_only,
    distinct_changes,
    message_key_id,
    pin,
    parse_changes,
)
from tidemark.operators.logstats import offset_gaps, partition_offsets, partition_skew, roll_files
from tidemark.operators.ordered import Scan, ordered_scan
from tidemark.plans.common import (
    CHANGE_TOPICS,
    POSITION,
    HEARTBEAT_TOPIC,
    HISTORY_TOPIC,
    LEGACY_USERS_TOPIC,
    SHIPMENTS_TOPIC,
    USERS_TOPIC,
    positions,
    topic_records,
)

# Minimal image schema for jobs that need only the key of a change.
KEY_IMAGE = T.StructType([T.StructField("id", T.LongType())])


def change_topic_changes(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Changes of the two change topics.  With ``columns``, one row per log
    position holding those columns: records are parsed where they are read
    and only the projected columns are shuffled to drop repeated copies."""
    ch = changes_only(parse_changes(topic_records(spark, base_dir, CHANGE_TOPICS), KEY_IMAGE))
    if columns is None:
        return ch
    return positions(ch.select(*dict.fromkeys([*POSITION, *columns])))


def decode_record_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's value as UTF-8 text (null when null or not UTF-8)."""
    return topic_records(spark, base_dir).select("topic", "partition", "offset",
                                                 utf8_text("value").alias("value_text"))


def filter_change_tables(spark: SparkSession, base_dir: str,
                         include: tuple[str, ...] = ("public.sales", "public.shipments")) -> DataFrame:
    """Changes whose source ``schema.table`` is on the allow-list."""
    ch = parse_changes(topic_records(spark, base_dir), KEY_IMAGE, key=None, keep=())
    return positions(ch.where(F.col("_is_change") & F.col("_table").isin(*include)).select(
        "topic", "partition", "offset", "_table", "_op", "_seq"))


def top_changed_keys(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most often changed ids of each change topic and their share.

    The per-topic top-k is a ranking filter, which Spark runs as a per-task
    group limit before the shuffle.
    """
    ch = distinct_changes(change_topic_changes(spark, base_dir).select("topic", "id", "_seq"))
    per_key = ch.groupBy("topic", "id").agg(F.count(F.lit(1)).alias("changes"))
    w = Window.partitionBy("topic").orderBy(F.col("changes").desc(), F.col("id").asc())
    top = per_key.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    totals = ch.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    # One row per topic of a fixed two-topic subscription: a bounded broadcast.
    return top.join(F.broadcast(totals), "topic").select(
        "topic", F.col("rank").cast("int").alias("rank"), "id", "changes",
        (F.col("changes") / F.col("_total")).alias("share"))


def shipment_transition_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status transitions of shipments and how long each status lasted."""
    recs = topic_records(spark, base_dir, SHIPMENTS_TOPIC)
    ch = parse_changes(recs, SHIPMENTS_IMAGE, key=None, keep=())
    ch = ch.where(F.col("_is_change") & F.col("after.shipment_id").isNotNull()).select(
        F.col("after.shipment_id").alias("shipment_id"), "_seq",
        F.col("after.status").alias("status"), F.col("after.updated_at").alias("updated_at"))
    ch = ch.dropDuplicates(["shipment_id", "_seq"])
    scanned = ordered_scan(ch, ["shipment_id"], ["_seq"], Scan(prev=["status", "updated_at"]))
    moves = scanned.where(F.col("_prev").isNotNull()
                          & ~F.col("status").eqNullSafe(F.col("_prev.status")))
    hours = (F.col("updated_at") - F.col("_prev.updated_at")) / F.lit(3_600_000_000.0)
    return moves.groupBy(F.col("_prev.status").alias("from_status"),
                         F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"))


def topic_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topics per source (the name before the first dot) with record counts."""
    recs = positions(topic_records(spark, base_dir).select(
        *POSITION, "timestamp", F.col("value").isNull().alias("_tomb")))
    return recs.groupBy(F.substring_index("topic", ".", 1).alias("source"), "topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_tomb"), 1)).alias("tombstones"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))


def partition_end_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return partition_offsets(positions(topic_records(spark, base_dir).select(*POSITION)))


def topic_schema_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = topic_records(spark, base_dir).where(F.col("value").isNotNull())
    return schema_catalog(recs)


def offset_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return offset_gaps(topic_records(spark, base_dir).select("topic", "partition", "offset").distinct())


def partition_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return partition_skew(positions(topic_records(spark, base_dir).select(*POSITION)))


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source changes the log delivered at two or more offsets."""
    ch = change_topic_changes(spark, base_dir, ["id", "_seq", "timestamp"])
    g = ch.groupBy("topic", "id", F.col("_seq").alias("lsn")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        ((F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp"))) / 1e6)
        .alias("delay_seconds"))
    return g.where(F.col("deliveries") >= 2)


def change_volume_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per topic, hour and kind of change."""
    p = parse_changes(topic_records(spark, base_dir), KEY_IMAGE, key=None, keep=())
    kind = (F.when(F.col("_tombstone"), F.lit("tombstone"))
            .when(F.col("_is_change"), F.col("_op")).otherwise(F.lit("other")))
    once = positions(p.select(*POSITION, utc_hour("timestamp").alias("hour"), kind.alias("kind")))
    return once.groupBy("topic", "hour", "kind").agg(F.count(F.lit(1)).alias("records"))


def replication_lag_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 and exact max of log time minus source commit time."""
    ch = change_topic_changes(spark, base_dir, ["timestamp", "_ts_ms"])
    lag = (F.unix_millis("timestamp") - F.col("_ts_ms")).alias("lag_ms")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return ch.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), q.alias("_q"), F.max(lag).alias("max_lag_ms")).select(
        "topic", "records", F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p95"), F.col("_q")[2].cast("bigint").alias("p99"),
        F.col("max_lag_ms").cast("bigint").alias("max_lag_ms"))


def approx_distinct_keys_per_day(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct changed ids per topic and day."""
    ch = change_topic_changes(spark, base_dir)
    return ch.groupBy("topic", utc_day("_ts").alias("day")).agg(
        F.approx_count_distinct("id", rsd).alias("keys"))


def out_of_order_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that arrive after a newer change (greater lsn) of the same row."""
    ch = change_topic_changes(spark, base_dir, ["id", "_seq"])
    scanned = ordered_scan(ch, ["topic", "partition", "id"], ["offset"], Scan(running_max="_seq"))
    late = scanned.where(F.col("_max_before") > F.col("_seq"))
    return late.select("topic", "partition", "offset", "id", F.col("_seq").alias("lsn"),
                       F.col("_max_before").alias("newer_lsn"))


def malformed_records_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unreadable values per topic partition: not UTF-8, or not one JSON value."""
    recs = topic_records(spark, base_dir).where(F.col("value").isNotNull())
    text = utf8_text("value")
    bad_utf8 = ~is_utf8("value")
    malformed = ~is_json(text)
    probe = F.struct(malformed.alias("bad"), bad_utf8.alias("not_utf8"))
    flagged = positions(pin(recs.select(*POSITION, probe.alias("_p")), "_p").where("_p.bad")
                        .select(*POSITION, F.col("_p.not_utf8").alias("_not_utf8")))
    return flagged.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("malformed"),
        F.count(F.when(F.col("_not_utf8"), 1)).alias("not_utf8"),
        F.min("offset").alias("first_offset"))


def missing_tombstones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deletes with no later tombstone for their key in the same partition."""
    recs = topic_records(spark, base_dir, CHANGE_TOPICS).withColumn("_key_id", message_key_id("key"))
    tombs = recs.where(F.col("value").isNull() & F.col("_key_id").isNotNull()).groupBy(
        "topic", "partition", "_key_id").agg(F.max("offset").alias("_last_tomb"))
    p = parse_changes(recs.where(F.col("value").isNotNull()), KEY_IMAGE, key=None,
                      keep=("_key_id",))
    deletes = positions(p.where(F.col("_is_change") & (F.col("_op") == "d")).select(
        "topic", "partition", "offset", "_key_id"))
    j = deletes.join(tombs, ["topic", "partition", "_key_id"], "left")
    return j.where(F.col("_last_tomb").isNull() | (F.col("_last_tomb") <= F.col("offset"))).select(
        "topic", "partition", "offset", F.col("_key_id").alias("id"))


def compact_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions a compacted log keeps: the last record per key, unless a tombstone."""
    recs = positions(topic_records(spark, base_dir).select(
        "topic", "partition", "offset", "key", F.col("value").isNull().alias("_tomb")))
    keyed = recs.where(F.col("key").isNotNull()).groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("offset", "_tomb"), "offset").alias("_last"))
    kept = keyed.where(~F.col("_last._tomb")).select("topic", "partition", F.col("_last.offset").alias("offset"))
    unkeyed = recs.where(F.col("key").isNull()).select("topic", "partition", "offset")
    return kept.unionByName(unkeyed)


def connector_downtime(spark: SparkSession, base_dir: str, gap_minutes: float = 30.0) -> DataFrame:
    """Silent periods: consecutive heartbeats more than ``gap_minutes`` apart."""
    beats = topic_records(spark, base_dir, HEARTBEAT_TOPIC).select("timestamp").distinct()
    scanned = ordered_scan(beats, [], ["timestamp"], Scan(prev=["timestamp"]))
    minutes = (F.unix_micros("timestamp") - F.unix_micros("_prev.timestamp")) / 60e6
    return scanned.where(F.col("_prev").isNotNull() & (minutes > gap_minutes)).select(
        F.col("_prev.timestamp").alias("silent_from"), F.col("timestamp").alias("silent_to"),
        minutes.alias("minutes"))


HISTORY_SCHEMA = T.StructType([
    T.StructField("databaseName", T.StringType()),
    T.StructField("schemaName", T.StringType()),
    T.StructField("ddl", T.StringType()),
    T.StructField("position", T.StructType([T.StructField("lsn", T.LongType())])),
])


def ddl_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schema changes recorded by the capture connector, in log order."""
    recs = topic_records(spark, base_dir, HISTORY_TOPIC)
    text = utf8_text("value")
    h = pin(recs.select("partition", "offset", "timestamp", json_object(text, HISTORY_SCHEMA).alias("h")), "h")
    h = h.where(F.col("h").isNotNull()).dropDuplicates(["partition", "offset"])
    return h.select("offset", F.col("timestamp").alias("recorded_at"),
                    F.col("h.databaseName").alias("database_name"),
                    F.col("h.schemaName").alias("schema_name"), F.col("h.ddl").alias("ddl"),
                    F.col("h.position.lsn").alias("lsn"))


def change_rate_spikes(spark: SparkSession, base_dir: str, sigmas: float = 3.0) -> DataFrame:
    """Hours whose change count is more than ``sigmas`` deviations above the
    topic's mean over every hour from its first to its last change."""
    ch = distinct_changes(change_topic_changes(spark, base_dir).select("topic", "id", "_seq", "_ts"))
    hourly = ch.groupBy("topic", utc_hour("_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("changes"))
    span = hourly.groupBy("topic").agg(F.min("hour").alias("_lo"), F.max("hour").alias("_hi"))
    hours = span.select("topic", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR")))
                        .alias("hour"))
    full = hours.join(hourly, ["topic", "hour"], "left").fillna(0, subset=["changes"])
    w = Window.partitionBy("topic")
    stats = full.select("topic", "hour", "changes", F.avg("changes").over(w).alias("_mean"),
                        F.stddev_pop("changes").over(w).alias("_sd"))
    spikes = stats.where(F.col("changes") > F.col("_mean") + sigmas * F.col("_sd"))
    return spikes.select("topic", "hour", "changes",
                         ((F.col("changes") - F.col("_mean")) / F.col("_sd")).alias("zscore"))


LEGACY_FIELDS = ["id", "email", "name", "created_at", "updated_at", "provider", "uid", "admin",
                 "country", "educational_institute", "subscribed", "locale"]


def legacy_field_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per users field of the flat legacy topic: absent, explicit null, or set."""
    recs = topic_records(spark, base_dir, LEGACY_USERS_TOPIC)
    text = utf8_text("value")
    as_text = T.StructType([T.StructField(f, T.StringType()) for f in LEGACY_FIELDS])
    probe = F.struct(F.json_object_keys(text).alias("keys"), json_object(text, as_text).alias("o"))
    objs = pin(recs.select("partition", "offset", probe.alias("_p")), "_p").where(F.col("_p.o").isNotNull())
    # Per field: 0 absent, 1 explicit null, 2 set -- a small code per record,
    # so only these codes are shuffled to drop repeated copies.
    codes = [F.when(~F.array_contains("_p.keys", f), 0).when(F.col(f"_p.o.{f}").isNull(), 1)
             .otherwise(2).alias(f) for f in LEGACY_FIELDS]
    once = objs.select("partition", "offset", *codes).dropDuplicates(["partition", "offset"])
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in LEGACY_FIELDS:
        aggs.append(F.count(F.when(F.col(f) == 0, 1)).alias(f"a_{f}"))
        aggs.append(F.count(F.when(F.col(f) == 1, 1)).alias(f"n_{f}"))
    t = once.agg(*aggs)
    stack = ", ".join(f"'{f}', a_{f}, n_{f}" for f in LEGACY_FIELDS)
    return t.selectExpr(f"stack({len(LEGACY_FIELDS)}, {stack}) AS (field, absent, nulls)", "_n").select(
        "field", "absent", "nulls", (F.col("_n") - F.col("absent") - F.col("nulls")).alias("present"))


def converter_mode_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and day, records with embedded schemas, bare, or unreadable."""
    recs = topic_records(spark, base_dir).where(F.col("value").isNotNull())
    text = utf8_text("value")
    # Only records that hold both names anywhere need a look at their members.
    named = text.contains('"schema"') & text.contains('"payload"')
    keys = F.when(named, F.json_object_keys(text))
    both = F.array_contains(keys, "schema") & F.array_contains(keys, "payload")
    mode = F.when(~json_is_object(text), "invalid").when(both, "wrapped").otherwise("bare")
    m = positions(recs.select(*POSITION, utc_day("timestamp").alias("day"), mode.alias("_m")))
    return m.groupBy("topic", "day").agg(
        F.count(F.when(F.col("_m") == "wrapped", 1)).alias("wrapped"),
        F.count(F.when(F.col("_m") == "bare", 1)).alias("bare"),
        F.count(F.when(F.col("_m") == "invalid", 1)).alias("invalid"))


def key_value_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change records whose message key does not name the row they change."""
    recs = topic_records(spark, base_dir, CHANGE_TOPICS).where(F.col("value").isNotNull())
    p = parse_changes(recs, KEY_IMAGE)
    ch = p.where(F.col("_is_change")).withColumn("key_id", message_key_id("key"))
    return positions(ch.where(F.col("key_id").isNull() | ~F.col("key_id").eqNullSafe(F.col("id"))).select(
        "topic", "partition", "offset", "key_id", F.col("id").alias("value_id")))


def archive_roll_by_count(spark: SparkSession, base_dir: str, size: int = 1000) -> DataFrame:
    recs = positions(topic_records(spark, base_dir, USERS_TOPIC).select(*POSITION, "timestamp"))
    return roll_files(recs, size)


def archive_roll_by_time(spark: SparkSession, base_dir: str, every: str = "10 seconds",
                         size: int = 1000) -> DataFrame:
    recs = positions(topic_records(spark, base_dir, USERS_TOPIC).select(*POSITION, "timestamp"))
    return roll_files(recs, size, interval=every)


# Reference SQL (DuckDB, over views named after the stored tables) for the
# jobs above whose result plain SQL states directly; the tests compare them.

TOPIC_INVENTORY_SQL = """
WITH p AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records)
SELECT split_part(topic, '.', 1) AS source, topic, count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS tombstones,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM p GROUP BY 1, 2
"""

PARTITION_END_OFFSETS_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records)
SELECT topic, "partition", count(*) AS records, min("offset") AS start_offset,
       max("offset") + 1 AS end_offset
FROM p GROUP BY 1, 2
"""

PARTITION_SKEW_REPORT_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
c AS (SELECT topic, "partition", count(*) AS records FROM p GROUP BY 1, 2)
SELECT topic, "partition", records,
       records / sum(records) OVER (PARTITION BY topic) AS share,
       records / avg(records) OVER (PARTITION BY topic) AS ratio,
       records / avg(records) OVER (PARTITION BY topic) > 2 AS hot
FROM c
"""

OFFSET_GAP_REPORT_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM p)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end,
       "offset" - prev - 1 AS missing
FROM l WHERE "offset" > prev + 1
"""

ARCHIVE_ROLL_BY_COUNT_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records
           WHERE topic = 'postgres.public.users'),
n AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS rn FROM p)
SELECT topic, "partition", CAST((rn - 1) // 1000 AS BIGINT) AS file_no,
       min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records
FROM n GROUP BY 1, 2, 3
"""

ARCHIVE_ROLL_BY_TIME_SQL = """
WITH p AS (SELECT DISTINCT ON ("partition", "offset") topic, "partition", "offset", "timestamp"
           FROM topic_records WHERE topic = 'postgres.public.users'),
i AS (SELECT *, make_timestamp(CAST(floor(epoch_us("timestamp") / 10000000) * 10000000 AS BIGINT))
                  AS interval_start FROM p),
n AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", interval_start ORDER BY "offset") AS rn
      FROM i)
SELECT topic, "partition", interval_start, CAST((rn - 1) // 1000 AS BIGINT) AS file_no,
       min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records
FROM n GROUP BY 1, 2, 3, 4
"""

CONNECTOR_DOWNTIME_SQL = """
WITH b AS (SELECT DISTINCT "timestamp" AS ts FROM topic_records
           WHERE topic = '__debezium-heartbeat.postgres'),
l AS (SELECT ts, lag(ts) OVER (ORDER BY ts) AS prev FROM b)
SELECT prev AS silent_from, ts AS silent_to,
       (epoch_us(ts) - epoch_us(prev)) / 60000000.0 AS minutes
FROM l WHERE prev IS NOT NULL AND (epoch_us(ts) - epoch_us(prev)) / 60000000.0 > 30
"""

DECODE_RECORD_VALUES_SQL = """
SELECT topic, "partition", "offset", try(decode(value)) AS value_text FROM topic_records
"""

# Distinct-position changes of the two change topics read with DuckDB's JSON
# functions (envelopes bare or under "payload"; integer image id).
CHANGE_TOPICS_CTE = """
WITH p AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
  FROM topic_records
  WHERE topic IN ('postgres.public.users', 'postgres.public.sales') AND value IS NOT NULL
), t AS (
  SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS txt FROM p
), j AS (
  SELECT topic, "partition", "offset", "timestamp", CAST(txt AS JSON) AS v FROM t
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT'
), e AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN json_exists(v, '$.payload') THEN json_extract(v, '$.payload') ELSE v END AS env
  FROM j
), c AS (
  SELECT topic, "partition", "offset", "timestamp", env ->> '$.op' AS op,
         CASE WHEN env ->> '$.op' = 'd' THEN json_extract(env, '$.before')
              ELSE json_extract(env, '$.after') END AS img,
         CAST(env ->> '$.source.lsn' AS BIGINT) AS lsn
  FROM e WHERE json_type(env) = 'OBJECT' AND env ->> '$.op' IN ('r', 'c', 'u', 'd')
), changes AS (
  SELECT topic, "partition", "offset", "timestamp", op, lsn, CAST(img ->> '$.id' AS BIGINT) AS id
  FROM c WHERE json_type(img) = 'OBJECT' AND json_type(img, '$.id') IN ('BIGINT', 'UBIGINT')
)
"""

TOP_CHANGED_KEYS_SQL = CHANGE_TOPICS_CTE + """
, d AS (SELECT DISTINCT topic, id, lsn FROM changes),
k AS (SELECT topic, id, count(*) AS changes FROM d GROUP BY topic, id),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY changes DESC, id) AS rn,
             sum(changes) OVER (PARTITION BY topic) AS total FROM k)
SELECT topic, CAST(rn AS INTEGER) AS rank, id, changes, changes / total AS share FROM r WHERE rn <= 10
"""

DUPLICATE_DELIVERIES_SQL = CHANGE_TOPICS_CTE + """
SELECT topic, id, lsn, count(*) AS deliveries, min("offset") AS first_offset, max("offset") AS last_offset,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS delay_seconds
FROM changes GROUP BY topic, id, lsn HAVING count(*) >= 2
"""

OUT_OF_ORDER_CHANGES_SQL = CHANGE_TOPICS_CTE + """
, w AS (SELECT *, max(lsn) OVER (PARTITION BY topic, "partition", id ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer
        FROM changes)
SELECT topic, "partition", "offset", id, lsn, newer AS newer_lsn FROM w WHERE newer > lsn
"""

# Every stored position with its value's JSON reading (null unless an object).
RECORD_OBJECTS_CTE = """
WITH p AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records),
t AS (SELECT topic, "partition", "offset", "timestamp", value IS NULL AS tomb,
             try(decode(value)) AS txt FROM p),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT'
                     THEN CAST(txt AS JSON) END AS v FROM t),
e AS (SELECT *, CASE WHEN json_exists(v, '$.payload') THEN json_extract(v, '$.payload') ELSE v END AS env
      FROM j)
"""

CHANGE_VOLUME_BY_HOUR_SQL = RECORD_OBJECTS_CTE + """
SELECT topic, date_trunc('hour', "timestamp") AS hour,
       CASE WHEN tomb THEN 'tombstone'
            WHEN json_type(env) = 'OBJECT' AND env ->> '$.op' IN ('r', 'c', 'u', 'd') THEN env ->> '$.op'
            ELSE 'other' END AS kind,
       count(*) AS records
FROM e GROUP BY 1, 2, 3
"""

CONVERTER_MODE_BY_DAY_SQL = RECORD_OBJECTS_CTE + """
, m AS (SELECT topic, CAST("timestamp" AS DATE) AS day,
               CASE WHEN v IS NULL THEN 'invalid'
                    WHEN json_exists(v, '$.schema') AND json_exists(v, '$.payload') THEN 'wrapped'
                    ELSE 'bare' END AS mode
        FROM e WHERE NOT tomb)
SELECT topic, day, count(*) FILTER (WHERE mode = 'wrapped') AS wrapped,
       count(*) FILTER (WHERE mode = 'bare') AS bare, count(*) FILTER (WHERE mode = 'invalid') AS invalid
FROM m GROUP BY 1, 2
"""

COMPACT_TOPIC_SQL = """
WITH p AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key,
                  value IS NULL AS tomb FROM topic_records),
l AS (SELECT topic, "partition", key, max("offset") AS last_offset FROM p WHERE key IS NOT NULL GROUP BY 1, 2, 3)
SELECT l.topic, l."partition", l.last_offset AS "offset"
FROM l JOIN p ON p.topic = l.topic AND p."partition" = l."partition" AND p."offset" = l.last_offset
WHERE NOT p.tomb
UNION ALL
SELECT topic, "partition", "offset" FROM p WHERE key IS NULL
"""

FILTER_CHANGE_TABLES_SQL = RECORD_OBJECTS_CTE + """
, c AS (SELECT topic, "partition", "offset",
               (env ->> '$.source.schema') || '.' || (env ->> '$.source.table') AS _table,
               env ->> '$.op' AS _op, CAST(env ->> '$.source.lsn' AS BIGINT) AS _seq
        FROM e WHERE json_type(env) = 'OBJECT' AND env ->> '$.op' IN ('r', 'c', 'u', 'd')
          AND json_type(env, '$.source') = 'OBJECT')
SELECT * FROM c WHERE _table IN ('public.sales', 'public.shipments')
"""

DDL_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT ON ("partition", "offset") "offset", "timestamp", try(decode(value)) AS txt
           FROM topic_records WHERE topic = 'schema-history.appdb'),
j AS (SELECT "offset", "timestamp", CAST(txt AS JSON) AS v FROM p
      WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT')
SELECT "offset", "timestamp" AS recorded_at, v ->> '$.databaseName' AS database_name,
       v ->> '$.schemaName' AS schema_name, v ->> '$.ddl' AS ddl,
       CAST(v ->> '$.position.lsn' AS BIGINT) AS lsn
FROM j
"""

LEGACY_FIELD_PRESENCE_SQL = """
WITH p AS (SELECT DISTINCT ON ("partition", "offset") try(decode(value)) AS txt
           FROM topic_records WHERE topic = 'appdb_legacy.public.users'),
j AS (SELECT CAST(txt AS JSON) AS v FROM p
      WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT'),
f AS (SELECT unnest(['id', 'email', 'name', 'created_at', 'updated_at', 'provider', 'uid', 'admin',
                     'country', 'educational_institute', 'subscribed', 'locale']) AS field),
c AS (SELECT field, CASE WHEN NOT json_exists(v, '$."' || field || '"') THEN 0
                         WHEN json_type(v, '$."' || field || '"') = 'NULL' THEN 1 ELSE 2 END AS state
      FROM j, f)
SELECT field, count(*) FILTER (WHERE state = 0) AS absent, count(*) FILTER (WHERE state = 1) AS nulls,
       count(*) FILTER (WHERE state = 2) AS present
FROM c GROUP BY field
"""
