"""Passages that repeat themselves: runs of words with a small period.

A run of period q that is three periods long holds a block of B words, B <= q < 2B, that stands
on a multiple of B and comes again q words later.  So at every scale B = 8, 16, 32, ... each block
is compared with all places up to 2B - 1 words on.  The sum of squared differences between a block
and a place is zero only if they are equal; a number-theoretic transform gives it for all places
at once, in whole numbers.  Each distance found is the seed of a run, which is then extended word by
word to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from sensorlake.llm.arrow_map import slices

LEAST_WORDS = 24
LEAST_PERIODS = 3
FIRST_SCALE = 8
LONGEST_BLOCK = 4096  # words compared of the blocks of larger scales
PRIME = 786433  # 3 * 2**18 + 1, with the primitive root 10: transforms stay exact in doubles
ROOT = 10
DIRECT = 128  # points of transforms that are one matrix product
NUMBERS_AT_ONCE = 1 << 22


def reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, for whole numbers below 2**53 held as doubles."""
    x = x - np.floor(x * (1 / PRIME)) * PRIME
    x[x < 0] += PRIME
    x[x >= PRIME] -= PRIME
    return x


@lru_cache(maxsize=None)
def powers(points: int, inverse: bool, rows: int, columns: int) -> np.ndarray:
    """Table of w**(i * k), where w is a root of unity of order ``points``."""
    w = pow(ROOT, (PRIME - 1) // points, PRIME)
    w = pow(w, -1, PRIME) if inverse else w
    row = np.array([pow(w, i, PRIME) for i in range(points)], np.float64)
    return row[np.outer(np.arange(rows), np.arange(columns)) % points]


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of every row of ``x``, not divided by its length."""
    points = x.shape[1]
    if points <= DIRECT:
        return reduced(x @ powers(points, inverse, points, points))
    inner = DIRECT
    outer = points // inner
    grid = x.reshape(-1, inner, outer)
    grid = reduced(powers(inner, inverse, inner, inner) @ grid)
    grid = reduced(grid * powers(points, inverse, inner, outer))
    grid = transform(grid.reshape(-1, outer), inverse).reshape(-1, inner, outer)
    return grid.transpose(0, 2, 1).reshape(-1, points)


def equal_places(values: np.ndarray, starts: np.ndarray, first: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and distances, from ``first`` to ``first + size - 1``, at which a block comes again.

    ``values`` are small enough that no sum of squared differences reaches the prime.
    """
    inside = np.arange(size)
    block = values[starts[:, None] + inside]
    text = values[starts[:, None] + first + np.arange(2 * size)]
    product = reduced(transform(np.pad(block, ((0, 0), (0, size))), True) * transform(text))
    scale = pow(2 * size, -1, PRIME)
    cross = reduced(transform(product, True)[:, :size] * scale)
    squares = np.cumsum(np.pad(text * text, ((0, 0), (1, 0))), axis=1)
    apart = (block * block).sum(1)[:, None] + squares[:, size:2 * size] - squares[:, :size] - 2 * cross
    block_number, place = np.nonzero((apart == 0) | (apart == -PRIME))
    return starts[block_number], place + first


def stretch(words: np.ndarray, start: int, period: int) -> tuple[int, int]:
    """The longest passage around ``start`` whose words come again ``period`` words later, copy included."""
    def same(begin: int, step: int) -> int:
        at, size = begin, 64
        while True:
            here = words[at:at + size] if step > 0 else words[max(0, at - size + 1):at + 1][::-1]
            there = (words[at + period:at + period + size] if step > 0
                     else words[max(0, at - size + 1) + period:at + 1 + period][::-1])
            n = min(len(here), len(there))
            differ = np.flatnonzero(here[:n] != there[:n])
            if len(differ):
                return at + step * int(differ[0])
            at += step * n
            if n < size:
                return at
            size *= 2

    end = same(start, 1)
    return (same(start - 1, -1) + 1 if start else 0), end + period


def find_runs(words: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """``start``, ``length`` and ``period`` of the runs in texts that stand one after another.

    ``words`` holds a number for every word, equal for equal words only, and after each text of
    ``lengths`` words one number that occurs nowhere else.
    """
    runs: list[tuple[int, int, int]] = []
    ends = np.cumsum(lengths + 1) - 1
    scale = FIRST_SCALE
    while len(lengths) and lengths.max() >= max(LEAST_WORDS, LEAST_PERIODS * scale):
        size = min(scale, LONGEST_BLOCK)
        kinds = int(((PRIME - 1) // size) ** 0.5) + 1
        mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
        values = np.concatenate([(mixed % np.uint64(kinds)).astype(np.float64), np.zeros(2 * scale + 2 * size)])
        starts = np.arange(0, len(words), scale)
        text = np.searchsorted(ends, starts)
        starts = starts[(lengths[text] >= max(LEAST_WORDS, LEAST_PERIODS * scale)) & (starts + scale < ends[text])]
        firsts = range(0 if scale == FIRST_SCALE else scale, 2 * scale, size)
        at_once = max(1, NUMBERS_AT_ONCE // (2 * size))
        found = [equal_places(values, starts[i:i + at_once], first, size)
                 for i in range(0, len(starts), at_once) for first in firsts]
        start, apart = (np.concatenate([f[k] for f in found] or [np.array([], np.int64)]) for k in (0, 1))
        order = np.lexsort((apart, start))
        start, apart = start[order], apart[order]
        left = apart > 0

        def cover(begin: int, end: int, period: int) -> None:
            """Leave out places inside a passage that repeats itself at a divisor of their distance."""
            low, high = np.searchsorted(start, [begin, end])
            left[low:high] &= (apart[low:high] % period != 0) | (start[low:high] + apart[low:high] + size > end)

        for run in runs:
            cover(run[0], run[0] + run[1], run[2])
        for i in np.flatnonzero(left):
            if not left[i]:
                continue
            period = int(apart[i])
            begin, end = stretch(words, int(start[i]), period)
            if end - period < start[i] + size:
                continue  # different words with equal values
            cover(begin, end, period)
            if end - begin >= max(LEAST_WORDS, LEAST_PERIODS * period):
                runs.append((begin, end - begin, period))
        scale *= 2
    return sorted(runs, key=lambda r: (r[0], r[2]))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts, and how many each text has.  Words are parted by ASCII white space."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, text = lists.flatten(), np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    real = pc.greater(pc.binary_length(words), 0)
    return words.filter(real), np.bincount(text[real.to_numpy(zero_copy_only=False)], minlength=len(lists))


def runs_and_rest(texts: pa.Array) -> tuple[list[list[dict]], pa.Array]:
    """The runs of every text, and the text left when each run keeps its first period only."""
    words, lengths = split_words(texts)
    firsts = np.cumsum(lengths + 1) - lengths - 1
    ends = firsts + lengths
    numbers = np.empty(len(words) + len(lengths), np.int64)
    is_word = np.ones(len(numbers), bool)
    is_word[ends] = False
    numbers[is_word] = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    numbers[ends] = len(words) + np.arange(len(lengths))
    found: list[list[dict]] = [[] for _ in lengths]
    kept = np.ones(len(numbers), bool)
    for start, length, period in find_runs(numbers, lengths):
        text = int(np.searchsorted(ends, start))
        found[text].append({"start": start - int(firsts[text]), "length": length, "period": period})
        kept[start + period:start + length] = False
    offsets = np.concatenate([[0], np.cumsum(np.add.reduceat(kept & is_word, firsts))]).astype(np.int32)
    rest = pa.ListArray.from_arrays(pa.array(offsets), words.filter(pa.array(kept[is_word])))
    return found, pc.binary_join(rest, " ")


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find what every text repeats over and over, and keep it once.

    A run is a stretch of consecutive words with smallest period q, at least 3 q and at least 24
    words long, that no neighbouring word extends.  Words are parted by ASCII white space and
    numbered from 0.  One row for each row of ``docs``: ``id_col``, ``runs`` (start, length and period,
    by start, then period) and ``collapsed``: the text, joined by single spaces, without the words that
    any run contains after its first period.  NULL and empty texts have no runs and an empty text.
    Rows are independent of each other: repeated ids and repeated texts each give their own row.
    """
    made = _parse_datatype_string("runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), *made.fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, rest = runs_and_rest(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, arrow.field(1).type),
                                                  rest.cast(arrow.field(2).type)], names=schema.names)

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, schema)


def run_digests(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """A short account of every text's runs: their number, the one repeated most often, and digests.

    Takes what :func:`collapse_runs` returns.  The run with the greatest ratio of length to period
    is described (of equal ones the first, then that of least period; NULLs without a run).
    ``runs_sha256`` covers a line ``start,length,period`` for each run.
    """
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    top = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(more(r, best), r).otherwise(best))
    return (collapsed.select("*", top.alias("top"), F.array_join(line, "\n").alias("lines"))
            .select(id_col, F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                    F.floor(F.lit(1000) * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
                    F.sha2(F.when(F.size("runs") > F.lit(0), F.concat("lines", F.lit("\n"))).otherwise(F.lit("")), 256)
                    .alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
