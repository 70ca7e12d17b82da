"""Language identification by words, backing off to character n-grams.

A known word scores each language by the log of its relative frequency there.
An unseen word is scored by its longest character n-grams that are known, then
by shorter ones.  A text gets the language with the best mean over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.hashing import byte_symbols, prefix_sums, span_hash, spans_where, text_slices
from tidemark.sources.tables import load_table

GRAMS = (5, 4, 3, 2, 1)
LETTER = np.zeros(256, bool)
LETTER[97:123] = LETTER[128:] = True
UNKNOWN = "und"


class Model(NamedTuple):
    """Sorted key hashes and their log frequency per language, for words (0) and each n-gram length.

    ``usual`` is the number of the language with the most labelled documents.
    """

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]
    usual: int


def has_letter(text: str) -> Column:
    """Whether a text column holds a letter of any script; false for null."""
    return F.coalesce(F.col(text).rlike(r"\pL"), F.lit(False))


def even_quota(sizes: list[int], total: int) -> int:
    """The most rows to take of each group so that about ``total`` are taken; small groups leave theirs to others."""
    left = total
    for i, size in enumerate(sorted(sizes)):
        quota = left // (len(sizes) - i)
        if size > quota:
            return max(1, quota)
        left -= size
    return max(sizes, default=1)


def _units(column: pa.Array) -> Iterator[tuple]:
    """Words and character n-grams of lower-cased texts, slice by slice.

    Yields (first row, row of each word, word hashes, n-gram finder); the
    finder maps a length to (word of each n-gram, n-gram hashes).
    """
    for row0, offsets, data in text_slices(pc.utf8_lower(column)):
        start, end, row = spans_where(LETTER[data], offsets)
        sums = prefix_sums(byte_symbols(0)[data], 0)
        chars = np.flatnonzero((data & 0xC0) != 0x80)
        chars = np.append(chars, len(data))

        def grams(size: int, which: np.ndarray, start=start, end=end, sums=sums, chars=chars) -> tuple[np.ndarray, np.ndarray]:
            first, last = np.searchsorted(chars, start[which]), np.searchsorted(chars, end[which])
            count = np.maximum(0, last - first - size + 1)
            total = np.cumsum(count) - count
            at = np.repeat(first - total, count) + np.arange(count.sum())
            return np.repeat(which, count), span_hash(sums, chars[at], chars[at + size], 0)

        yield row0, row, span_hash(sums, start, end, 0), grams


def fit(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", fit_docs: int = 30_000,
        max_words: int = 200_000, max_grams: int = 100_000) -> Model:
    """Count words and n-grams per language over a bounded sample of labelled documents.

    The sample holds about ``fit_docs`` documents, as many of each language as
    it has, up to an even share.  They are chosen by a hash of their text, and
    each language has one at least; rows without a language or text are left
    out.  The model keeps the
    ``max_words`` most frequent words that occur twice at least, and as many
    as ``max_grams`` n-grams of each length.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    sizes = {r["lang"]: r for r in labelled.groupBy("lang").agg(F.count("*").alias("n"), F.min(place).alias("least")).collect()}
    quota = even_quota([r["n"] for r in sizes.values()], fit_docs)
    bounds = docs.sparkSession.createDataFrame(
        [(lang, max(r["least"], (quota << 40) // r["n"])) for lang, r in sizes.items()], "lang string, bound long")
    sample = labelled.join(F.broadcast(bounds), "lang").where(place <= F.col("bound")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            names, code = langs.dictionary, langs.indices.to_numpy()
            for row0, row, words, grams in _units(batch.column(1)):
                every = np.arange(len(words))
                for size in (0, *GRAMS):
                    word, key = (every, words) if size == 0 else grams(size, every)
                    lang = code[row0 + row[word]]
                    for i in np.unique(lang):
                        found, times = np.unique(key[lang == i], return_counts=True)
                        yield pa.record_batch([
                            pa.array(np.full(len(found), size, np.int32)), names.take(pa.array(np.full(len(found), i))),
                            found.view(np.int64), times], names=["size", "lang", "key", "n"])

    counts = sample.mapInArrow(count, "size int, lang string, key long, n long") \
        .groupBy("size", "key", "lang").agg(F.sum("n").alias("n")) \
        .groupBy("size", "key").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"))
    best = Window.partitionBy("size").orderBy(F.desc("total"), "key")
    kept = counts.where(F.col("total") > 1).withColumn("place", F.row_number().over(best)) \
        .where(F.col("place") <= F.when(F.col("size") == 0, max_words).otherwise(max_grams))
    rows = kept.select("size", "key", F.explode("by").alias("lang", "n")).toArrow()  # bounded by max_words and max_grams
    langs = rows.column("lang").combine_chunks().dictionary_encode()
    languages = sorted(langs.dictionary.to_pylist())
    lang = np.array([languages.index(x) for x in langs.dictionary.to_pylist()], np.int64)[langs.indices.to_numpy()]
    length, key, n = (rows.column(x).to_numpy() for x in ("size", "key", "n"))
    tables = {}
    for size in (0, *GRAMS):
        own = length == size
        keys, row = np.unique(key[own].view(np.uint64), return_inverse=True)
        times = np.zeros((len(keys), len(languages)))
        times[row, lang[own]] = n[own]
        tables[size] = keys, np.log((times + 0.05) / (times.sum(0) + 1)).astype(np.float32)
    usual = max(range(len(languages)), key=lambda i: sizes[languages[i]]["n"], default=0)
    return Model(languages, tables, usual)


def _look_up(table: tuple[np.ndarray, np.ndarray], key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which keys are known, their rows of the table)"""
    keys, _ = table
    if not len(keys):
        return np.zeros(len(key), bool), np.zeros(len(key), np.int64)
    at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
    return keys[at] == key, at


def predict(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to documents.

    The prediction is one of the model's languages, or ``und`` with score 0
    where the text is null or has no letter, or the model is empty.  A text
    with letters but no n-gram that the model knows gets the usual language.
    The score is the softmax of the languages' mean word scores.  Both replace
    columns of the same name; other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def judge(texts: pa.Array) -> pa.Array:
        languages, tables, usual = shared.value
        n = len(languages)
        best, score = np.full(len(texts), usual), np.full(len(texts), 1 / max(1, n))
        known_text = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        for row0, row, words, grams in _units(texts) if n else ():
            values = np.zeros((len(words), n), np.float32)
            known, at = _look_up(tables[0], words)
            values[known] = tables[0][1][at[known]]
            scored = known.copy()
            for size in GRAMS:
                rest = np.flatnonzero(~scored)
                if not len(rest):
                    break
                word, key = grams(size, rest)
                known, at = _look_up(tables[size], key)
                word, at = word[known], at[known]
                times = np.bincount(word, minlength=len(words))
                found = np.flatnonzero(times)
                for i in range(n):
                    values[found, i] = np.bincount(word, tables[size][1][at, i], len(words))[found] / times[found]
                scored[found] = True
            row, values = row[scored], values[scored]
            size = int(row.max()) + 1 if len(row) else 0
            times = np.bincount(row, minlength=size)
            judged = np.flatnonzero(times)
            mean = np.stack([np.bincount(row, values[:, i], size)[judged] / times[judged] for i in range(n)], 1)
            odds = np.exp(mean - mean.max(1, keepdims=True, initial=-np.inf))
            best[row0 + judged] = mean.argmax(1)
            score[row0 + judged] = 1 / odds.sum(1)
        best[~known_text], score[~known_text] = n, 0
        names = pa.array([*languages, UNKNOWN])
        score[best == n] = 0
        return pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score)], ["lang_pred", "score"])

    return docs.drop("lang_pred", "score").withColumn("__judged", judge(text_col)).select("*", "__judged.*").drop("__judged")


def language_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its predicted language, learned from three in four documents by id."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text", "lang") \
        .withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    return predict(docs, fit(docs.where(~F.col("held_out")))).select("doc_id", "held_out", "lang_pred", "score")
