"""How quality filters interact: what each one removes in every order of applying them.

Documents reduce to the set of filters they fail, so an audit counts these sets
once and then works on small matrices: a document goes at the earliest place
that a filter it fails has in the order.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import load_table

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def removal_steps(fails: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The step (from 0) at which each order removes each set of failed filters.

    ``fails`` (sets x filters) tells which filters a set holds, ``places``
    (orders x filters) where each filter stands in an order: the inverse of
    its permutation.  This is their min-plus product, where a failed filter
    costs nothing and a passed one more than any step.  A set that no filter
    removes gets the number of filters.
    """
    never = fails.shape[1]
    cost = np.where(fails, 0, never)
    return np.minimum((cost[:, None, :] + places[None]).min(axis=2), never)


def audit_sets(fails: np.ndarray, weights: np.ndarray, names: str) -> pd.DataFrame:
    """Counts for every order and step.

    ``weights`` (sets x 3) counts the documents of each set, the good ones and
    the toxic ones.
    """
    k = fails.shape[1]
    orders = np.array(list(permutations(range(k))))
    places = np.argsort(orders, axis=1)
    step = removal_steps(fails, places)
    order = np.broadcast_to(np.arange(len(orders)), step.shape)
    gone = np.zeros((3, len(orders), k + 1), np.int64)
    for kind in range(3):
        np.add.at(gone[kind], (order, step), np.broadcast_to(weights[:, kind, None], step.shape))
    removed, good, toxic = gone[:, :, :k]
    # A filter's documents that are not removed at its own step went earlier.
    failing = weights[:, 0] @ fails
    alone = weights[:, 0] @ (fails & (fails.sum(axis=1) == 1)[:, None])
    share = np.zeros(k, np.int64)
    np.add.at(share, orders, removed)
    columns = [weights[:, 0].sum() - removed.cumsum(axis=1), removed, failing[orders] - removed, alone[orders], good, toxic, share[orders]]
    return pd.DataFrame({"filter_order": np.repeat(["".join(names[f] for f in o) for o in orders], k),
                         "step": np.tile(np.arange(1, k + 1, dtype=np.int32), len(orders))}
                        | {name: c.ravel().astype(np.int64) for name, c in zip(COUNTS, columns, strict=True)})


def audit_filters(counted: DataFrame, filters: list[str], part_col: str = "part") -> DataFrame:
    """What each filter removes at each step of every order of applying them, per part.

    ``counted`` has the part, one boolean column per filter (true where a
    document fails it; null passes) and the numbers ``docs``, ``good`` and
    ``toxic`` of such documents; several rows may describe one set.  The
    filters get the letters A, B, C ... in the given order.  Per part,
    ``filter_order`` and ``step``: the documents kept after the step and
    removed by it; those failing its filter but removed earlier
    (``redundant``); those failing no other one (``unique_fails``); good and
    toxic ones removed; and ``shapley``, what its filter removes over all
    orders together.  A null part is the empty string.  All orders of more
    than seven filters would be too many rows.
    """
    if not 1 <= len(filters) <= 7:
        raise ValueError("an audit takes one to seven filters")
    names = "ABCDEFG"[:len(filters)]
    flags = [F.coalesce(F.col(f), F.lit(False)).alias(n) for f, n in zip(filters, names, strict=True)]
    sets = counted.select(F.coalesce(F.col(part_col), F.lit("")).alias("part"), *flags, "docs", "good", "toxic") \
        .groupBy("part", *names).agg(*(F.sum(c).alias(c) for c in ("docs", "good", "toxic")))

    def audit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:  # a row for each set of failed filters
        out = audit_sets(rows[list(names)].to_numpy(bool), rows[["docs", "good", "toxic"]].to_numpy(np.int64), names)
        out.insert(0, "part", key[0])
        return out

    return sets.groupBy("part").applyInPandas(
        audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def text_rules(text: Column, min_words: int = 100, distinct_percent: int = 80, capital_percent: int = 10,
               symbols: str = "[#$%&*|]") -> dict[str, Column]:
    """Simple filters on a text, true where it fails: too few words, too many repeated words,
    too many capitals, or any of ``symbols``.  Words stand between ASCII white space."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    counts = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"short": counts["all"] < min_words, "repetitive": 100 * counts["distinct"] < distinct_percent * counts["all"],
            "capitals": 100 * capitals > capital_percent * F.length(text), "symbols": text.rlike(symbols)}


def count_failures(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Numbers of documents by part and failed filters: :func:`text_rules` and ``copy``.

    A document is a copy if a smaller id has the same text, in any part.  A
    null text is empty; a null id is greater than all others; of rows that
    repeat an id and its text, one counts as the original.  ``good`` and
    ``toxic`` count documents labelled 1; repeated labels count if any is 1.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rules = text_rules(text)
    # The digest tells texts apart, so that only short rows are shuffled.
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                       F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), *(rule.alias(name) for name, rule in rules.items()))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                                           F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    known = rows.join(marks, "id", "left").fillna(0, ["good", "toxic"])
    # Copies add up to one row for each text, part and its labels' sums before texts meet, however many there are.
    alike = known.groupBy("digest", "part", *rules).agg(
        F.count(F.lit(1)).alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"),
        F.min(F.struct(F.col("id").isNull(), "id", "part", "good", "toxic")).alias("first"))
    original = F.col("first") == F.min("first").over(Window.partitionBy("digest"))
    one = F.struct(F.lit(False).alias("copy"), *(F.when(original, v).otherwise(0).cast("long").alias(c) for c, v in (
        ("docs", F.lit(1)), ("good", F.col("first.good")), ("toxic", F.col("first.toxic")))))
    alike = alike.withColumn("one", one)
    rest = F.struct(F.lit(True).alias("copy"), *((F.col(c) - F.col(f"one.{c}")).alias(c) for c in ("docs", "good", "toxic")))
    return alike.select("part", *rules, F.inline(F.array("one", rest)))


def filter_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of five filters on the documents table, per language."""
    docs, labels = (load_table(spark, base_dir, t) for t in ("documents", "labels"))
    return audit_filters(count_failures(docs, labels), ["short", "repetitive", "capitals", "symbols", "copy"])
