"""Keyed change operators: latest version, current state, state at a time,
and the changes between two snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.wire import utc_day
from tidemark.operators.ordered import Scan, ordered_scan


def latest_by_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The last version of each key by ``order`` (deletes included).

    A grouped ``max_by`` rather than a ranking window: the aggregate runs a
    partial step in every task before the shuffle, so a key with millions of
    versions sends one row per task, not all of its rows to one task.
    """
    payload = [c for c in df.columns if c not in key]
    best = F.max_by(F.struct(*payload), F.struct(*order)).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in payload])


def apply_changes(changes: DataFrame, key: list[str], order: list[str] = ("_seq",),
                  op: str = "_op", base: DataFrame | None = None) -> DataFrame:
    """Current table state from an optional base snapshot plus a change log.

    Rank first, drop deletes second: a delete that is the last change of a
    key removes it, and an older change replayed later cannot revive it.
    The result does not depend on the order or repetition of the input.
    """
    log = changes if base is None else base.unionByName(changes, allowMissingColumns=True)
    last = latest_by_key(log, list(key), list(order))
    return last.where(F.col(op) != F.lit("d"))


def state_as_of(changes: DataFrame, key: list[str], at: Column, time_col: str = "_ts",
                order: list[str] = ("_seq",), op: str = "_op") -> DataFrame:
    """Table state from the changes stamped at or before ``at``."""
    return apply_changes(changes.where(F.col(time_col) <= at), key, order, op)


def capture_changes(old: DataFrame, new: DataFrame, key: list[str],
                    compare: list[str] | None = None) -> DataFrame:
    """Create, update and delete events that turn ``old`` into ``new``.

    A full outer join on the key; a row whose compared columns are equal
    (nulls equal to nulls) emits nothing.  Output: ``_op`` (c, u or d), the
    new row's columns (only the key for deletes) and ``changed``, the sorted
    names of the differing columns for updates.
    """
    cols = compare or [c for c in new.columns if c not in key]
    o = old.select(*key, F.struct(*cols).alias("_old"), F.lit(True).alias("_in_old"))
    n = new.select(*key, F.struct(*cols).alias("_new"), F.lit(True).alias("_in_new"))
    j = o.join(n, on=key, how="full_outer")
    diff = F.array_compact(F.array(*[
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in sorted(cols)
    ]))
    op = (F.when(F.col("_in_old").isNull(), F.lit("c"))
          .when(F.col("_in_new").isNull(), F.lit("d"))
          .otherwise(F.lit("u")))
    out = j.select(*key, *[F.col(f"_new.{c}").alias(c) for c in cols], op.alias("_op"),
                   F.when(op == "u", diff).alias("changed"))
    return out.where((F.col("_op") != "u") | (F.size("changed") > 0))


def lost_changes(changes: DataFrame) -> DataFrame:
    """Changes that can't follow the one before them, so the log misses something in between.

    ``changes`` has each change once: ``id, _seq, _op`` and the images
    ``before`` and ``after`` as variants.  The known row is the after image of
    the id's previous change; there is none at first or after a delete.  A
    create shows a loss if a row is known; an update or delete if its before
    image, where the log carries one, meets no known row or another one.  Only
    fields in both images are compared, as JSON values, and ``fields`` names
    those that differ.  ``previous_lsn`` is the position of the previous change.
    """
    def members(image: str) -> Column:
        return F.transform_values(F.try_variant_get(image, "$", "map<string,variant>"), lambda _, v: F.to_json(v))

    rows = changes.select("id", "_seq", "_op", members("before").alias("before"), members("after").alias("after"))
    scanned = ordered_scan(rows, ["id"], ["_seq"], Scan(prev=["_seq", "_op", "after"]))
    known = F.when(F.col("_prev._op") != "d", F.col("_prev.after"))
    differing = F.filter(F.map_keys("before"), lambda f: F.map_contains_key(known, f) & ~F.col("before")[f].eqNullSafe(known[f]))
    fields = F.when((F.col("_op") != "c") & known.isNotNull(), F.array_sort(differing)).otherwise(F.array().cast("array<string>"))
    judged = scanned.withColumns({"_known": known.isNotNull(), "fields": fields})
    lost = ((F.col("_op") == "c") & F.col("_known")) | (
        F.col("_op").isin("u", "d") & F.col("before").isNotNull() & (~F.col("_known") | (F.size("fields") > 0)))
    return judged.where(lost).select("id", F.col("_seq").alias("lsn"), F.col("_op").alias("op"),
                                     F.col("_prev._seq").alias("previous_lsn"), "fields")


def winners_by_day(changes: DataFrame, columns: list[str]) -> DataFrame:
    """The change that decides each row's state at the end of each UTC day, from the day it takes effect.

    ``changes`` has ``id, _seq, _ts``.  At a day's end the greatest ``_seq``
    of all changes made up to then counts, so a change with an older position
    than one of an earlier day never takes effect.  Output: ``id, day,
    columns``, ``until`` (the day the next one takes effect, or null) and
    ``before``, a struct of ``columns`` of the one it replaces.  Changes
    without a time take effect behind all others.  A row has one change a day
    at most when its changes meet, however often it changes.
    """
    day = F.coalesce(utc_day("_ts"), F.lit("9999-12-31").cast("date"))
    daily = changes.groupBy("id", day.alias("day")).agg(F.max_by(F.struct("_seq", *columns), "_seq").alias("_c")).select("id", "day", "_c.*")
    by_day = Window.partitionBy("id").orderBy("day")
    newest = F.max("_seq").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    winning = daily.withColumn("_newest", newest).where(F.col("_newest").isNull() | (F.col("_seq") > F.col("_newest")))
    return winning.select("id", "day", *columns, F.lead("day").over(by_day).alias("until"), F.lag(F.struct(*columns)).over(by_day).alias("before"))
