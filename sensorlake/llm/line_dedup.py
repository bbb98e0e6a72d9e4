"""Remove lines that repeat an earlier line of the corpus, or nearly do.

Equal lines are found by hash.  Nearly equal ones may differ by a few words, more in longer lines.  A
line is split into one segment more than edits are allowed, so that edits leave one of them whole.
It stands in the other line too, as far from the nearer end or one word off, and is looked up there among
lines of like length.  Lines that share a segment are then compared by a banded bit-parallel edit
distance over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm import bitmaps
from sensorlake.llm.arrow_map import slices
from sensorlake.llm.buckets import whole_buckets
from sensorlake.llm.groups import groups_of_similar, in_blocks
from sensorlake.llm.jaccard_join import mixed
from sensorlake.llm.periodic_runs import split_words
from sensorlake.session import saved

WORDS_AN_EDIT = 12  # a line may differ by one word for so many words of the shorter one
MOST_EDITS = 3  # whatever its length; the band of the comparison has 2 * MOST_EDITS + 1 bits
CHARACTERS_AT_ONCE = 1 << 20  # of a group of similar lines in one task; larger groups are compared block by block
ROW_CHARACTERS = 256  # that a line counts for besides its own
CELLS_AT_ONCE = 1 << 22
ODD = 0x9E3779B97F4A7C15
WORD = r"[^ \t-\r]"


def allowed_edits(words):
    """Words by which a line of so many words may differ from one as long or longer; for arrays too."""
    return np.minimum(words // WORDS_AN_EDIT, MOST_EDITS)


@lru_cache(maxsize=None)
def length_classes() -> np.ndarray:
    """Where classes of line lengths begin: about a fifth apart, and wherever one more edit is allowed."""
    starts = [0, WORDS_AN_EDIT]
    while starts[-1] < 1 << 31:
        more = (starts[-1] // WORDS_AN_EDIT + 1) * WORDS_AN_EDIT
        step = starts[-1] + max(2, starts[-1] // 5)
        starts.append(min(step, more) if allowed_edits(starts[-1]) < MOST_EDITS else step)
    return np.array(starts)


def segment_places(edits: int) -> Iterator[tuple[int, bool, int]]:
    """Number, side and shift of the segments that one of two lines within ``edits`` has whole.

    Segments are counted from both ends.  If edits spoil both outer ones, the inner one that is
    whole has a single edit before it (seen from its own end), so it is off by one word at most.
    """
    for i in range(edits + 1):
        from_left, number = i % 2 == 0, i // 2
        for shift in range(-number, number + 1):
            yield number, from_left, shift


def segment_keys(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two nearly equal lines have one in common, and the number of the line of each.

    A key stands for the words of a segment, its number and a class of line lengths.  Every line
    has those of its own class, and of the next lower one if a line there may be near it.
    """
    words, lengths = split_words(lines)
    coded = words.dictionary_encode()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(w) for w in coded.dictionary.cast("binary").to_pylist()], np.uint64)
    # Sums of words times powers of an odd number; times the inverse power of its start, a
    # passage has the same sum wherever it stands.
    power, inverse = (np.cumprod(np.full(len(words) + 1, x, np.uint64)) for x in (ODD, pow(ODD, -1, 1 << 64)))
    sums = np.zeros(len(words) + 1, np.uint64)
    if len(words):
        np.cumsum(mixed(hashes)[coded.indices.to_numpy(zero_copy_only=False)] * power[:-1], out=sums[1:])
    firsts, keys, owners = np.cumsum(lengths) - lengths, [], []
    starts, above = length_classes(), np.full(len(lengths), -1)
    for less in range(MOST_EDITS + 1):
        of = np.searchsorted(starts, lengths - less, side="right") - 1
        allowed = np.where(of != above, allowed_edits(starts[of]), 0)
        above = of
        for edits in range(max(1, less), MOST_EDITS + 1):
            line = np.flatnonzero(allowed == edits)
            size = starts[of[line]] // (edits + 1)
            for number, from_left, shift in segment_places(edits):
                at = (number * size if from_left else lengths[line] - (number + 1) * size) + shift
                fits = (at >= 0) & (at + size <= lengths[line])
                here, begin = line[fits], at[fits] + firsts[line[fits]]
                label = (of[here] * 4 + number * 2 + from_left).astype(np.uint64)
                keys.append(mixed((sums[begin + size[fits]] - sums[begin]) * inverse[begin] + mixed(label)))
                owners.append(here)
    return np.concatenate(keys), np.concatenate(owners)


def keyed_lines(texts: DataFrame) -> DataFrame:
    """``item``, the hash that ``xxhash64`` gives a line, and its ``keys``; a line may have several rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                lines = {line for text in part.column(0).to_pylist() for line in text.split(b"\n")}
                lines = [line for line in lines if len(line) >= 2 * WORDS_AN_EDIT - 1]
                keys, owners = segment_keys(pa.array(lines, pa.binary()).view(pa.string()))
                order = np.argsort(owners, kind="stable")
                offsets = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(lines)))]).astype(np.int32)
                items = np.array([xxhash.xxh64_intdigest(line, 42) for line in lines], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(items), pa.ListArray.from_arrays(offsets, keys[order].view(np.int64))], names=["item", "keys"])

    return texts.select(F.col("text").cast("binary")).mapInArrow(run, "item long, keys array<long>").filter("size(keys) > 0")


def within_edits(words: np.ndarray, firsts: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of lines ``a`` and ``b`` differ by no more words than the shorter one allows.

    Line i is ``lengths[i]`` numbers of ``words`` from ``firsts[i]`` on.  All pairs advance together,
    word by word of ``b``.  Bit o of ``reached[d]`` tells whether d edits turn the words so far into
    the first words of ``a``, o - MOST_EDITS more than they are.
    """
    band = 2 * MOST_EDITS + 1
    near = np.zeros(len(a), bool)
    order = np.argsort(-lengths[b], kind="stable")
    done = 0
    while done < len(order):
        pairs = order[done:done + max(1, CELLS_AT_ONCE // (int(lengths[b[order[done]]]) + band))]
        done += len(pairs)
        of_a, of_b = lengths[a[pairs]], lengths[b[pairs]]
        steps = int(of_b[0])
        place = np.arange(-MOST_EDITS, steps + MOST_EDITS + 1)[:, None]
        left = np.where((place >= 0) & (place < of_a), words[np.clip(firsts[a[pairs]] + place, 0, len(words) - 1)], -1)
        right = words[np.minimum(firsts[b[pairs]] + np.arange(steps)[:, None], len(words) - 1)]
        reached = [np.full(len(pairs), sum(1 << MOST_EDITS + i for i in range(d + 1)), np.uint8) for d in range(MOST_EDITS + 1)]
        ends = np.searchsorted(-of_b, -np.arange(steps), side="left")  # pairs with a word at each step
        for step in range(steps):
            n = ends[step]
            equal = np.zeros(n, np.uint8)
            for o in range(band):
                equal |= (left[step + o, :n] == right[step, :n]).astype(np.uint8) << np.uint8(o)
            before = None
            for d in range(MOST_EDITS + 1):
                old = reached[d][:n]
                new = old & equal
                if before is not None:
                    new |= before | before >> np.uint8(1) | reached[d - 1][:n] << np.uint8(1) | reached[d - 1][:n]
                before, reached[d][:n] = old.copy(), new
        end = (of_a - of_b + MOST_EDITS).clip(0, 7).astype(np.uint8)
        allowed = allowed_edits(np.minimum(of_a, of_b))
        found = np.choose(allowed, reached) >> end & np.uint8(1)
        near[pairs] = (found == 1) & (abs(of_a - of_b) <= allowed)
    return near


def near_earlier(words: pa.Array, edges: np.ndarray) -> np.ndarray:
    """Which lines are within the allowed edits of one before them in their group.

    Groups lie between ``edges``.  Lines are compared with those before them, the nearest first, and
    no more once one is found.
    """
    split, lengths = split_words(words)
    codes, firsts = split.dictionary_encode().indices.to_numpy(zero_copy_only=False), np.cumsum(lengths) - lengths
    place = np.arange(len(words)) - np.repeat(edges[:-1], np.diff(edges))
    found, back = np.zeros(len(words), bool), 1
    while len(left := np.flatnonzero(~found & (place >= back))):
        reach = np.minimum(place[left], 2 * back - 1) - back + 1
        b = np.repeat(left, reach)
        a = b - back - (np.arange(len(b)) - np.repeat(np.cumsum(reach) - reach, reach))
        close = abs(lengths[a] - lengths[b]) <= allowed_edits(np.minimum(lengths[a], lengths[b]))
        a, b = a[close], b[close]
        found[b[within_edits(codes, firsts, lengths, a, b)]] = True
        back *= 2
    return found


def nearly_repeated(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """``line``: hashes of lines that are within the allowed edits of a line that comes earlier."""
    members = saved(groups_of_similar(saved(keyed_lines(texts))))
    wanted = saved(members.select(F.col("item").alias("line")).distinct())
    place = bitmaps.bit_of("line", bitmaps.bits_for(wanted.count()))
    some = bitmaps.with_bit(lines, place, bitmaps.bitmap(wanted.select(place.alias("bit"))), "wanted").filter("wanted")
    met = (some.join(wanted, "line").groupBy(F.col("line").alias("item"))
           .agg(F.min(F.struct("place", "words")).alias("first")))
    placed = in_blocks(members.join(met, "item").select("group", "item", "first.place", "first.words"),
                       F.length("words") + F.lit(ROW_CHARACTERS), CHARACTERS_AT_ONCE, ["place"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, edges in whole_buckets(batches, ["group"]):
            yield pd.DataFrame({"line": rows["item"][near_earlier(pa.array(rows["words"], pa.string()), edges)]})

    return placed.select("group", "low", "high", "item", "words").mapInPandas(compare, "line long").distinct()


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: Sequence[str] = ()) -> DataFrame:
    """Take out of every text the lines that repeat an earlier line of the corpus.

    Lines count in the order of ids, then within the text.  Of equal lines the first stays, unless it
    nearly repeats a line that comes earlier still: one that differs by no more than one word for every
    ``WORDS_AN_EDIT`` of the shorter line, ``MOST_EDITS`` at most.  Lines without a word stay as they are.
    Returns one row for each row of ``docs``: ``id_col``, ``text_col`` (never NULL), ``n_lines`` (with a word),
    ``n_removed`` and the columns ``keep``.  Rows with equal id and text are one document to this operator
    and keep the same lines; a NULL id comes first.
    """
    texts = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                         F.struct(F.lit(0), *keep).alias("rest"))
             .select(F.xxhash64("id", "text").alias("doc"), "id", "text", "rest"))
    lines = (texts.select("doc", "id", F.posexplode(F.split("text", "\n")).alias("n", "words"))
             .filter(F.col("words").rlike(WORD))
             .select(F.struct("id", "doc", "n").alias("place"), F.xxhash64("words").alias("line"), "words"))
    near = nearly_repeated(texts, lines)
    # The second hash tells apart lines whose first is equal.
    kept = (lines.select("place", "line", F.xxhash64("words", F.lit(1)).alias("check"))
            .groupBy("line", "check").agg(F.min("place").alias("place"))
            .join(near, "line", "left_anti").select("place.doc", "place.n")
            .groupBy("doc").agg(F.collect_set("n").alias("kept")))
    worded = F.filter(F.transform("every", lambda t, i: F.when(t.rlike(WORD), i)), lambda i: i.isNotNull())
    removed = F.array_except("worded", F.coalesce("kept", F.array().cast("array<int>")))
    # Each step is a column of its own, so that a text is split once and not for every line.
    left = F.array_except(F.sequence(F.lit(0), F.size("every") - F.lit(1)), F.col("removed"))
    return (texts.join(kept, "doc", "left").withColumn("every", F.split("text", "\n")).withColumn("worded", worded)
            .withColumn("removed", removed)
            .select(F.col("id").alias(id_col), F.when(F.size("removed") == F.lit(0), F.col("text")).otherwise(
                        F.array_join(F.transform(left, lambda i: F.get("every", i)), "\n")).alias(text_col),
                    F.size("worded").alias("n_lines"), F.size("removed").alias("n_removed"),
                    *[F.col("rest")[c].alias(c) for c in keep]))
