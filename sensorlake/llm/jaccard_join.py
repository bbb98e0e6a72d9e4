"""Documents that share most of their word shingles, linked without comparing all pairs.

Sets of shingles are partitioned into groups of similar ones: a set is cut into so many parts by
hash that two linked sets, which differ in few shingles, have an equal part, and sets with an equal
part share a group.  Inside a group a matrix of shingles and small bands of sets holds each band's
union.  A set's overlap with a union bounds its overlap with every member, so only bands that
reach the least overlap are opened and their members compared exactly.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.arrow_map import slices
from sensorlake.llm.buckets import broadcast_if_small
from sensorlake.llm.components import connected_components
from sensorlake.llm.groups import groups_of_similar, in_blocks
from sensorlake.llm.periodic_runs import split_words
from sensorlake.session import saved

WORDS = 3  # in a shingle
PERCENT = 90  # least size of the intersection in percent of the union
SPARE = 1  # equal parts beyond the first that linked sets have at least
BAND, MOST_BANDS = 16, 64  # sets, or more in large groups, whose union is one row of the matrix
SHINGLES_AT_ONCE = 1_000_000  # of a group in one task; larger groups are compared block by block
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes."""
    x = (x ^ x >> np.uint64(32)) * MIX[0]
    x = (x ^ x >> np.uint64(29)) * MIX[1]
    return x ^ x >> np.uint64(32)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of every text as sorted hashes.  A-Z count as a-z.

    A text of one or two words is one shingle; one without words has none.
    """
    words, lengths = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = words.dictionary_encode()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(w) for w in coded.dictionary.cast("binary").to_pylist()], np.uint64)
    hashes = mixed(hashes)[coded.indices.to_numpy(zero_copy_only=False)] if len(words) else hashes
    run = np.zeros(max(0, len(hashes) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        run += hashes[k:k + len(run)] * MIX[k]
    run = mixed(run)
    for end, n in zip(np.cumsum(lengths).tolist(), lengths.tolist()):
        if n >= WORDS:
            yield np.unique(run[end - n:end - WORDS + 1])
        else:
            yield mixed((hashes[end - n:end] * MIX[:n]).sum(keepdims=True) + np.uint64(n))[:n]


def most_apart(size: int) -> int:
    """Shingles that are in one of two linked sets only, if the larger one has ``size``."""
    return 2 * size * (100 - PERCENT) // (100 + PERCENT)


@lru_cache(maxsize=None)
def size_classes() -> list[int]:
    """Where classes of set sizes begin, each about a quarter above the one before."""
    starts = [1]
    while starts[-1] < 1 << 31:
        starts.append(max(starts[-1] + 1, starts[-1] * 5 // 4))
    return starts


@lru_cache(maxsize=256)
def part_edges(parts: int) -> np.ndarray:
    return np.array([-(-(i << 64) // parts) for i in range(parts)], np.uint64)


def equal_part_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of which two linked, but different, sets have one in common.

    Linked sets differ in at most ``most_apart`` of the larger one's class, and each shingle
    spoils one part, so ``SPARE`` + 1 parts stay equal.  The smaller set may have to look into the next
    class as well.  Empty parts say nothing; they are left out unless all equal parts could be empty.
    """
    size, starts, keys = len(shingles), size_classes(), []
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles, dtype=np.uint64)])
    for number in range(bisect_right(starts, size), bisect_right(starts, size * 100 // PERCENT) + 1):
        apart = most_apart(starts[number] - 1)
        if not apart:
            continue
        edges = np.append(np.searchsorted(shingles, part_edges(apart + 1 + SPARE)), size)
        filled = edges[1:] > edges[:-1]
        part = np.arange(len(filled), dtype=np.uint64) + np.uint64(number << 40)
        key = mixed((sums[edges[1:]] - sums[edges[:-1]]) + mixed(part))
        keys.append(key[filled] if (~filled).sum() <= SPARE else key)
    return np.concatenate(keys) if keys else np.array([], np.uint64)


def _sets(docs: DataFrame, id_col: str, text_col: str, made: str, make) -> DataFrame:
    """``id``, ``item`` (a hash of the whole set) and what ``make`` yields for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = list(shingle_sets(part.column(1)))
                keys = [mixed(s.sum(keepdims=True) + np.uint64(len(s)))[0] for s in sets]
                flat = [make(s) for s in sets]
                offsets = np.concatenate([[0], np.cumsum([len(f) for f in flat])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.array(keys, np.uint64).view(np.int64)),
                     pa.array(np.array([len(s) for s in sets], np.int64)),
                     pa.ListArray.from_arrays(offsets, np.concatenate(flat).view(np.int64))],
                    names=["id", "item", "n", made])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(
        run, f"id {id_type}, item long, n long, {made} array<long>")


def link_sets(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join some sets (given by position) as all linked pairs among them would.

    Visits the sets outward from one; each is compared with those not reached yet, band by band.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort((sizes, [s[0] for s in sets]))  # those with an equal least shingle are mostly alike
    owner = np.repeat(np.arange(len(sets)), sizes[order])
    codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    ends = np.cumsum(sizes[order])
    bands = min(MOST_BANDS, -(-len(sets) // BAND))
    band = np.arange(len(sets)) * bands // len(sets)
    union = np.zeros((bands, codes.max() + 1), bool)
    union[band[owner], codes] = True
    waiting, links = np.ones(len(sets), bool), []
    while waiting.any():
        reached = [int(np.argmax(waiting))]
        waiting[reached[0]] = False
        while reached and waiting.any():
            at = reached.pop()
            size = int(sizes[order[at]])
            own = codes[ends[at] - size:ends[at]]
            qualifies = 100 * union[:, own].sum(1) >= PERCENT * size
            members = np.flatnonzero(waiting & qualifies[band])
            if not len(members):
                continue
            mark = np.zeros(union.shape[1], bool)
            mark[own] = True
            shared = np.array([np.count_nonzero(mark[codes[ends[m] - sizes[order[m]]:ends[m]]]) for m in members])
            near = members[(100 + PERCENT) * shared >= PERCENT * (size + sizes[order[members]])]
            waiting[near] = False
            links += [(int(order[at]), int(order[m])) for m in near]
            reached += near.tolist()
    return links


def similar_links(docs: DataFrame, groups: DataFrame, sets: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Links ``a`` and ``b`` between the ids of different sets.  ``sets`` has one row for each set."""
    members = saved(groups.join(sets, "item"))
    wanted = broadcast_if_small(members.select(F.col("id").alias(id_col)).distinct())
    shingles = _sets(docs.join(wanted, id_col, "left_semi"), id_col, text_col, "shingles", lambda s: s)
    placed = in_blocks(members.join(shingles.select("item", "shingles"), "item"), F.col("n"), SHINGLES_AT_ONCE)
    together = ["group", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets_here, links = None, [], [], []
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            lists = batch.column(4)
            flat, offsets = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
            for i, (*here, doc) in enumerate(zip(*(c.tolist() for c in columns))):
                if here != key:
                    links += [(ids[a], ids[b]) for a, b in link_sets(sets_here)] if len(ids) > 1 else []
                    key, ids, sets_here = here, [], []
                ids.append(doc)
                sets_here.append(flat[offsets[i]:offsets[i + 1]].copy())
        links += [(ids[a], ids[b]) for a, b in link_sets(sets_here)] if len(ids) > 1 else []
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], ids_type) for k in (0, 1)], names=["a", "b"])

    from pyspark.sql.pandas.types import to_arrow_type
    ids_type = to_arrow_type(docs.schema[id_col].dataType)
    id_name = docs.schema[id_col].dataType.simpleString()
    return placed.select(*together, "id", "shingles").mapInArrow(compare, f"a {id_name}, b {id_name}")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others.

    Two documents are linked if their sets of three-word shingles have at least 90 percent of their
    union in common.  One row for each row of ``docs``: ``id_col``, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest id of the group.  NULL and empty texts have no shingles and are
    linked with nothing.  A row without an id links nothing and has no ``component_id``.  Different texts
    that share an id count as one document where it is the smallest id of either text.
    """
    every = saved(_sets(docs, id_col, text_col, "keys", equal_part_keys))
    some = every.filter("n > 0 AND id IS NOT NULL")
    sets = saved(some.groupBy("item").agg(F.min("id").alias("id"), F.max("n").alias("n")))
    groups = connected_components(similar_links(docs, groups_of_similar(some), sets, id_col, text_col))
    placed = sets.join(groups, F.col("id") == F.col("node"), "left").select(
        "item", F.coalesce("component", "id").alias("component"))
    return every.join(placed, "item", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
