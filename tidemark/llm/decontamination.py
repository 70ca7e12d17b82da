"""Finding benchmark passages in training documents, with DataFrame functions only.

Every window of benchmark words contains a shorter piece that starts at a
multiple of a stride in the document, so a document is probed at each stride
against a broadcast table of benchmark pieces.  Probes that hit are verified word
by word over the windows around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.rows import with_keys
from tidemark.sources.tables import load_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_PIECES = 2_000_000


def normal_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case; null has none."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), lambda w: w != "")


def _window_words(benchmark: DataFrame, window: int, item_col: str, text_col: str) -> DataFrame:
    """Items with words: (item, item_words, size), where size is the length of their windows."""
    return benchmark.select(F.col(item_col).alias("item"), normal_words(F.col(text_col)).alias("item_words")) \
        .where(F.size("item_words") > 0).withColumn("size", F.least(F.size("item_words"), F.lit(window)))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Windows of benchmark items that occur in documents.

    Returns (__doc, __text_hash, start, size, item): the 0-based first word of
    the window in the document, its number of words, and the item.
    """
    items = _window_words(benchmark, window, item_col, item_text_col)
    sizes = [r["size"] for r in items.select("size").distinct().collect()]  # at most ``window`` values
    piece = (F.col("size") / 2 + 1).cast("int")  # any window holds a piece at a multiple of size - piece + 1
    pieces = items.withColumn("piece", piece).select(
        "item", "item_words", "size", F.explode(F.sequence(F.lit(0), F.size("item_words") - F.col("piece"))).alias("offset"),
        F.col("piece")).withColumn("hash", F.xxhash64("size", F.slice("item_words", F.col("offset") + 1, F.col("piece"))))
    # A piece carries the words of the windows around it, not the whole item, so its rows are small.
    before = F.greatest(F.col("offset") + F.col("piece") - F.col("size"), F.lit(0))
    pieces = pieces.select("item", "size", "hash", (F.col("offset") - before).alias("offset"),
                           F.slice("item_words", before + 1, F.col("offset") - before + F.col("size")).alias("item_words"))

    words = with_keys(docs.select(id_col, text_col), id_col, text_col) \
        .select("__doc", "__text_hash", normal_words(F.col(text_col)).alias("words"))

    def probes(size: int) -> Column:
        length = size // 2 + 1
        last = F.size("words") - length
        starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(size - length + 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(
            i.alias("at"), F.xxhash64(F.lit(size), F.slice("words", i + 1, length)).alias("hash")))

    probed = words.select("*", F.explode(F.concat(*map(probes, sizes)) if sizes else F.array().cast(
        "array<struct<at:int,hash:bigint>>")).alias("probe")).select("*", "probe.at", "probe.hash").drop("probe")
    if pieces.count() <= BROADCAST_PIECES:
        pieces, probed = F.broadcast(pieces), probed.withColumn("skipped", F.lit(0))
    else:  # Probes are shuffled, with no more words than a window reaches on either side.
        probed = probed.withColumn("skipped", F.greatest(F.col("at") - window, F.lit(0))).select(
            "__doc", "__text_hash", "hash", "skipped", (F.col("at") - F.col("skipped")).alias("at"),
            F.slice("words", F.col("skipped") + 1, F.col("at") - F.col("skipped") + window).alias("words"))
    met = probed.join(pieces, "hash")
    # All windows of the item that hold the piece, at the same distance in the document.
    length = (F.col("size") / 2 + 1).cast("int")
    first = F.greatest(F.col("offset") + length - F.col("size"), F.col("offset") - F.col("at"), F.lit(0))
    last = F.least(F.col("offset"), F.size("item_words") - F.col("size"),
                   F.size("words") - F.col("size") + F.col("offset") - F.col("at"))
    windows = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    shift = F.col("at") - F.col("offset")  # from the piece's words to the probe's
    return met.select("*", shift.alias("shift"), F.filter(windows, lambda w: F.slice("words", w + shift + 1, F.col("size"))
                                                         == F.slice("item_words", w + 1, F.col("size"))).alias("same")) \
        .select("__doc", "__text_hash", "shift", "skipped", "size", "item", F.explode("same").alias("w")) \
        .select("__doc", "__text_hash", (F.col("w") + F.col("shift") + F.col("skipped")).alias("start"), "size", "item")


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20,
                      id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text") -> DataFrame:
    """Documents with the benchmark words they hold.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one.  A document word inside an occurrence of a window is hit.
    Adds ``n_words``, ``n_hit``, ``hit_words`` (their 0-based numbers),
    ``items`` (ids of the items found, sorted as strings) and
    ``contaminated``: some words are hit, and at least one in ``one_in``.
    These replace columns of the same name; other columns stay.  Null texts
    have no words.  Repeated rows get equal results.
    """
    hits = benchmark_hits(docs, benchmark, window, id_col, text_col, item_col, item_text_col)
    each = hits.groupBy("__doc", "__text_hash").agg(
        F.collect_set(F.struct("start", "size")).alias("__windows"),
        F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    covered = F.array_sort(F.array_distinct(F.flatten(F.transform(
        "__windows", lambda w: F.sequence(w["start"], w["start"] + w["size"] - 1)))))
    base = with_keys(docs.drop("n_words", "n_hit", "hit_words", "items", "contaminated"), id_col, text_col)
    return base.join(each.select("__doc", "__text_hash", "items", covered.alias("hit_words")),
                     ["__doc", "__text_hash"], "left").drop("__doc", "__text_hash").withColumns({
                         "n_words": F.size(normal_words(F.col(text_col))).cast("long"),
                         "n_hit": F.coalesce(F.size("hit_words"), F.lit(0)).cast("long"),
                         "hit_words": F.coalesce("hit_words", F.array().cast("array<int>")),
                         "items": F.coalesce("items", F.array().cast("array<string>")),
                     }).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))


def remove_hit_words(marked: DataFrame, text_col: str = "text") -> DataFrame:
    """Cut the hit words, and what follows each up to the next word, out of marked texts."""
    other = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
    lead = F.regexp_extract(text_col, f"^[{other}]+", 0)
    parts = F.regexp_extract_all(text_col, F.lit(f"[^{other}]+[{other}]*"), F.lit(0))
    kept = F.filter(parts, lambda _, i: ~F.array_contains("hit_words", i))
    return marked.withColumn(text_col, F.when(F.col("n_hit") > 0, F.concat(lead, F.array_join(kept, ""))).otherwise(F.col(text_col)))


def decontamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: words inside benchmark windows, the items they come from, and the verdict."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    return mark_contaminated(docs, load_table(spark, base_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated")
