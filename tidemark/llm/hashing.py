"""Vectorised hashing of spans of text inside Arrow batches.

A prefix sum of byte symbols times powers of an odd base gives the hash of any
span (a word, a line, a 100-byte string) in constant time, so operators hash
every window of every text with a few numpy passes and no per-row Python.
Equal byte spans always have equal hashes; two lanes with independent symbols
and bases give 128 bits where equality has to be certain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 400_000  # small enough that numpy reuses its memory for each slice
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so no value is lost)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(lane: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of a lane's base and of its inverse, modulo 2**64."""
    known = _powers.get(lane)
    if known is None or len(known[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (_BASES[lane], pow(_BASES[lane], -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        known = _powers[lane] = (tables[0], tables[1])
    return known


def byte_symbols(lane: int, fold_case: bool = False) -> np.ndarray:
    """A random 64-bit symbol for each byte; with fold_case A-Z share those of a-z."""
    byte = np.arange(256, dtype=np.uint64)
    if fold_case:
        byte[65:91] += np.uint64(32)
    return mix(byte + np.uint64(1 + 1000 * lane))


def prefix_sums(symbols: np.ndarray, lane: int) -> np.ndarray:
    sums = np.empty(len(symbols) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(symbols * powers(lane, len(symbols) + 1)[0][:len(symbols)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray, lane: int) -> np.ndarray:
    """Hashes of the spans [start, end) of the sequence behind ``sums``."""
    return mix((sums[end] - sums[start]) * powers(lane, len(sums))[1][start])


def window_hash(sums: np.ndarray, length: int, lane: int) -> np.ndarray:
    """Hashes of all windows of ``length`` consecutive symbols."""
    n = max(0, len(sums) - length)
    return mix((sums[length:] - sums[:n]) * powers(lane, len(sums))[1][:n])


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets, bytes) for runs of rows of about SLICE_BYTES; null is empty.

    A text longer than that is a slice of its own: texts are never cut.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        last = min(max(last, row + 1), len(column))
        yield row, offsets[row:last + 1] - offsets[row], data[offsets[row]:offsets[last]]
        row = last


def spans_where(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of the maximal runs of true positions within each row."""
    n = len(inside)
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | cut[1:n]
    last[:-1] &= ~inside[1:] | cut[1:n]
    start = np.flatnonzero(first)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets)))
    return start, np.flatnonzero(last) + 1, row


ASCII_SPACE = np.zeros(256, bool)
ASCII_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of every word, a run of bytes other than ASCII white space."""
    return spans_where(~ASCII_SPACE[data], offsets)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _signatures(symbols: np.ndarray, row: np.ndarray, length: int,
                gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each piece, signature of each window, whether the window is in one row)."""
    pieces = window_hash(prefix_sums(symbols, 0), gram, 0)
    count = max(0, len(symbols) - length + 1)
    return pieces, sliding_min(pieces, length - gram + 1)[:count], row[:count] == row[len(row) - count:]


def signature_pieces(symbols: np.ndarray, row: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Hashes of all pieces that are the signature of a window, once for each place they stand at."""
    pieces, least, whole = _signatures(symbols, row, length, gram)
    width = length - gram + 1
    rest = np.zeros(width - 1, np.uint64)
    if not len(least):
        return rest[:0]
    most = ~sliding_min(np.concatenate([~rest, ~np.where(whole, least, np.uint64(0)), ~rest]), width)
    return pieces[pieces == most]


def signature_runs(symbols: np.ndarray, row: np.ndarray, length: int,
                   gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group each row's windows of ``length`` symbols by a signature they contain.

    The signature of a window is the least hash among its ``gram``-symbol
    pieces, so equal windows have equal signatures wherever they stand, and
    neighbouring windows mostly share one.  Returns (first window, number of
    windows, signature) of each run of neighbours with one signature.
    """
    _, least, whole = _signatures(symbols, row, length, gram)
    count = len(least)
    if not count:
        return np.empty(0, np.int64), np.empty(0, np.int64), least
    first = whole.copy()
    first[1:] &= (least[1:] != least[:-1]) | (row[1:count] != row[:count - 1])
    start = np.flatnonzero(first)
    total = np.cumsum(np.append(0, whole))
    return start, total[np.append(start[1:], count)] - total[start], least[start]
