"""Count the tokens a lower-casing word vocabulary gives a text, without making them.

Each word starts as one symbol per byte.  The adjacent pair of the lowest rank is merged
again and again, with a heap over a linked list of symbols; what remains is the number of
initial symbols less the number of merges.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.arrow_map import map_column
from sensorlake.llm.byte_bpe import byte_characters, read_vocabulary

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Capital letters that Unicode 16 added with a small letter of another length in UTF-8.
NEW_CAPITALS = str.maketrans({"\ua7cb": "\u0264", "\ua7dc": "\u019b"})
REMEMBERED = 300_000  # chunks whose count a worker keeps at a time
REMEMBERED_LENGTH = 64  # bytes of the longest such chunk


class TokenCounter:
    """Token counts of one vocabulary file (JSON with merges and an end-of-word suffix)."""

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {(a, b): r for r, (a, b) in reversed(list(enumerate(merges)))}
        self.character = {b: c for c, b in byte_characters().items()}
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = set(special)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        self.chunks: dict[bytes, int] = {}

    def word(self, text: str) -> int:
        """Tokens of one word, by merging."""
        symbols = [self.character[b] for b in text.encode()]
        symbols[-1] += self.suffix
        n, rank = len(symbols), self.rank
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, symbols[i], symbols[i + 1]) for i in range(n - 1)
                if (r := rank.get((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = a + b, ""
            merges += 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank.get((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (r, i, symbols[i], symbols[k]))
            if (h := before[i]) >= 0 and (r := rank.get((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (r, h, symbols[h], symbols[i]))
        return n - merges

    def _chunk(self, chunk: bytes) -> int:
        count = 0
        for part in self.special_pattern.split(chunk.decode("utf-8", "replace")):
            if part in self.special:
                count += 1
            else:  # lower case letter by letter: a sigma that ends a word is like any other
                lower = "".join(map(str.lower, unicodedata.normalize("NFC", part).translate(NEW_CAPITALS)))
                count += sum(map(self.word, WORDS.findall(lower)))
        if len(chunk) <= REMEMBERED_LENGTH:
            if len(self.chunks) >= REMEMBERED:
                self.chunks.clear()
            self.chunks[chunk] = count
        return count

    def count(self, text: bytes) -> int:
        """Tokens of a whole text in UTF-8.  No token spans white space."""
        known, count = self.chunks, 0
        for chunk in text.split():
            found = known.get(chunk)
            count += self._chunk(chunk) if found is None else found
        return count


@lru_cache(maxsize=2)
def counter(vocabulary: bytes) -> TokenCounter:
    """The counter of a vocabulary file's content, built once in each worker process."""
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` long, ``n_tokens`` long and ``over_limit`` of every row.

    ``n_bytes`` is the text's length in UTF-8, ``over_limit`` whether it has more than
    ``limit`` tokens.  A NULL text counts as empty.  Repeated rows are counted one by one.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def make():
        count = counter(vocabulary.value).count
        return lambda texts: ([len(t or b"") for t in texts], [count(t or b"") for t in texts])

    counts = map_column(docs, [id_col], text_col, "binary", "n_bytes long, n_tokens long", make)
    return counts.withColumn("over_limit", F.col("n_tokens") > F.lit(limit))
