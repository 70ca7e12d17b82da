"""Jobs that check what the log and its replicas can be trusted for, and where personal data lies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.keys import same_email
from tidemark.functions.wire import base64_decimal, epoch_micros_to_timestamp, json_object, utc_day, utf8_text, variant_text
from tidemark.operators.changes import apply_changes, latest_by_key, lost_changes, state_as_of, winners_by_day
from tidemark.operators.envelope import SALES_IMAGE, USERS_IMAGE, distinct_changes, message_key_id, parse_changes, pin
from tidemark.operators.ordered import Scan, ordered_scan
from tidemark.plans.common import (
    CHANGE_TOPICS,
    LEGACY_USERS_TOPIC,
    POSITION,
    SALES_TOPIC,
    USERS_TOPIC,
    epoch_ms,
    positions,
    sales_changes,
    topic_changes,
    topic_records,
    users_changes,
)
from tidemark.sources.tables import load_table

KEY_ONLY = T.StructType([T.StructField("id", T.LongType())])
# Emails are read as variants, since only texts count.
EMAIL_IMAGE = T.StructType([T.StructField("id", T.LongType()), T.StructField("email", T.VariantType())])


def sales_replica_as_of(spark: SparkSession, base_dir: str, as_of: str = "2026-03-15 00:00:00") -> DataFrame:
    """The sales table as it stood at ``as_of`` (UTC), from its change log."""
    ch = sales_changes(spark, base_dir, distinct=False).select("id", "_seq", "_op", "_ts_ms", "image")
    return state_as_of(ch, ["id"], F.lit(epoch_ms(as_of)), time_col="_ts_ms").select(
        "id", F.col("_seq").alias("as_of_lsn"), "image.productID", base64_decimal("image.amount").alias("amount"),
        epoch_micros_to_timestamp("image.sold_at").alias("sold_at"), "image.currency")


def lost_sale_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales changes whose before image is not what the previous change left: the log misses a change between them."""
    return lost_changes(distinct_changes(topic_changes(spark, base_dir, SALES_TOPIC, T.VariantType(), keep=())))


def rows_to_resync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users and sales to read again from the source, since a record about them was unreadable.

    A record is made good once a later one in its partition brings a newer
    change of the row than all before it.  Records whose message key names no
    row can't be, and are counted under a null id.
    """
    p = parse_changes(topic_records(spark, base_dir, CHANGE_TOPICS).where(F.col("value").isNotNull()), KEY_ONLY)
    change = F.col("_is_change") & F.col("id").isNotNull()
    read = positions(p.select(*POSITION, "timestamp", F.when(change, F.col("id")).otherwise(message_key_id("key")).alias("id"),
                              F.when(change, F.col("_seq")).alias("_seq"), (~change).alias("_bad")))
    row = ["topic", "partition", "id"]
    bad = read.where("_bad")
    # Only rows with an unreadable record need their changes in order.
    affected = read.where("id IS NOT NULL").join(bad.select(row).distinct(), row, "left_semi")
    newest = affected.groupBy(row).agg(F.max("_seq").alias("_newest"))
    scanned = ordered_scan(affected, row, ["offset"], Scan(running_max="_seq")).where("_bad").join(newest, row)
    stale = scanned.where(F.col("_newest").isNull() | (F.col("_newest") <= F.col("_max_before")))
    return stale.select("topic", "id", "timestamp").unionByName(bad.where("id IS NULL").select("topic", "id", "timestamp")) \
        .groupBy("topic", "id").agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("since"))


def topic_lag_by_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition, how far its latest record lies behind (or before) the latest source commit it carries."""
    p = parse_changes(topic_records(spark, base_dir), KEY_ONLY, key=None, keep=())
    latest = p.groupBy("topic", "partition").agg(F.max("timestamp").alias("latest_record"), F.max("_ts_ms").alias("_commit"))
    return latest.select("topic", "partition", "latest_record", F.timestamp_millis("_commit").alias("latest_commit"),
                         (F.unix_millis("latest_record") - F.col("_commit")).alias("lag_ms"))


def daily_user_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users and subscribers at the end of each UTC day, and how many joined or left that day."""
    ch = users_changes(spark, base_dir, distinct=False).where(F.col("_ts_ms").isNotNull()).select(
        "id", "_seq", "_ts", (F.col("_op") != "d").alias("live"),
        ((F.col("_op") != "d") & F.coalesce("image.subscribed", F.lit(False))).alias("subscribed"))
    won = winners_by_day(ch, ["live", "subscribed"])
    was = lambda c: F.coalesce(F.col(f"before.{c}"), F.lit(False))
    moved = won.groupBy("day").agg(
        F.count_if(F.col("live") & ~was("live")).alias("joined"), F.count_if(~F.col("live") & was("live")).alias("gone"),
        F.sum(F.col("subscribed").cast("long") - was("subscribed").cast("long")).alias("_subscribed"))
    span = ch.agg(F.min(utc_day("_ts")).alias("a"), F.max(utc_day("_ts")).alias("b")).where("a IS NOT NULL")
    days = span.select(F.explode(F.sequence("a", "b")).alias("day"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row for each day
    filled = days.join(moved, "day", "left").fillna(0)
    return filled.select("day", F.sum(F.col("joined") - F.col("gone")).over(upto).alias("users"),
                         F.sum("_subscribed").over(upto).alias("subscribed"), "joined", "gone")


def restated_sales_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's sales as they stood when the day closed and as they stand now, by the UTC day of the sale.

    Days before the first change in the log are left out: nothing tells how they closed.
    """
    ch = sales_changes(spark, base_dir, distinct=False).select(
        "id", "_seq", "_ts", (F.col("_op") != "d").alias("live"), utc_day(epoch_micros_to_timestamp("image.sold_at")).alias("sold"),
        F.coalesce(base64_decimal("image.amount"), F.lit(0)).cast("decimal(18,2)").alias("amount"))
    won = winners_by_day(ch, ["live", "sold", "amount"]).where("live AND sold IS NOT NULL")
    closing = (F.col("day") <= F.col("sold")) & (F.col("until").isNull() | (F.col("until") > F.col("sold")))
    current = F.col("until").isNull()
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0)).cast("decimal(18,2)")
    days = won.where(closing | current).groupBy(F.col("sold").alias("day")).agg(
        F.count_if(closing).alias("closed_sales"), total(closing).alias("closed_total"),
        F.count_if(current).alias("current_sales"), total(current).alias("current_total"))
    first = ch.agg(F.min(utc_day("_ts")).alias("first")).scalar()
    return days.where(F.col("day") >= first).withColumn("restated", (F.col("current_total") - F.col("closed_total")).cast("decimal(18,2)"))


def legacy_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the flat legacy topic with an integer id: ``offset, partition, id, email`` (texts only) and ``deleted``."""
    kind = T.StructType([*EMAIL_IMAGE.fields, T.StructField("__deleted", T.VariantType())])
    rows = pin(topic_records(spark, base_dir, LEGACY_USERS_TOPIC).select("partition", "offset", json_object(utf8_text("value"), kind).alias("r")), "r")
    return rows.where(F.col("r.id").isNotNull()).select(
        "partition", "offset", "r.id", variant_text("r.email").alias("email"),
        F.coalesce(variant_text("r.__deleted") == "true", F.lit(False)).alias("deleted"))


def match_legacy_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every user of the legacy database the current users with the same email.

    Emails are compared as :func:`same_email` gives them; equal ids mean nothing.
    """
    old = latest_by_key(legacy_rows(spark, base_dir), ["id"], ["offset", "partition"]).where("NOT deleted").select(
        F.col("id").alias("legacy_id"), same_email("email").alias("_email"))
    ch = topic_changes(spark, base_dir, USERS_TOPIC, EMAIL_IMAGE, keep=()).select("id", "_seq", "_op", F.col("image.email").alias("email"))
    new = apply_changes(ch, ["id"]).groupBy(same_email("email").alias("_email")).agg(F.array_sort(F.collect_list("id")).alias("user_ids"))
    # A legacy user without an email gets a key of its own, so that these don't all meet in one task.
    key = F.coalesce("_email", F.concat(F.lit(" "), F.col("legacy_id").cast("string")))
    return old.withColumn("_email", key).join(new.where("_email IS NOT NULL"), "_email", "left").select(
        "legacy_id", F.coalesce("user_ids", F.array().cast("array<bigint>")).alias("user_ids"))


def personal_data_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each email address is stored, with the ids it belongs to there and its spellings.

    Covers every version in both databases' logs, also of deleted users, the
    exports and the console's accounts.
    """
    def found(rows: DataFrame, place: str, id_col: Column, email: Column) -> DataFrame:
        return rows.select(same_email(email).alias("email"), F.lit(place).alias("place"), id_col.cast("long").alias("id"), email.alias("spelling"))

    ch = parse_changes(topic_records(spark, base_dir, USERS_TOPIC), EMAIL_IMAGE, key=None, keep=()).where("_is_change")
    images = ch.select(F.explode(F.array("before", "after")).alias("i"))
    exports, accounts = (load_table(spark, base_dir, t) for t in ("user_snapshots", "console_users"))
    places = found(images, "users", F.col("i.id"), F.col("i.email")) \
        .unionByName(found(legacy_rows(spark, base_dir), "legacy", F.col("id"), F.col("email"))) \
        .unionByName(found(exports, "export", F.col("id"), F.col("email"))) \
        .unionByName(found(accounts, "console", F.col("id"), F.col("email")))
    return places.where("email IS NOT NULL AND id IS NOT NULL").distinct().groupBy("email", "place", "id").agg(
        F.array_sort(F.collect_list("spelling")).alias("spellings"))
