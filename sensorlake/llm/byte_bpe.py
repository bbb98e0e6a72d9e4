"""Byte-level byte-pair encoding and decoding, exact and in linear time.

A text is encoded by taking the longest token at each position and stepping back to a
shorter one wherever two neighbours could not stand side by side after all merges.  Which
neighbours can is decided from the merge list alone and remembered in a table, so the
result equals merging pair by pair.  Decoding gathers slices of one byte string through a
table of offsets.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from sensorlake.llm.arrow_map import map_column

# How byte-level vocabularies split text before merging.
PRETOKENS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
             r"|\s+(?!\S)|\s+")
# Every Unicode white space character, as the pattern above understands \s.
SPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                          0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# White space and the run of other characters after it: no pretoken reaches past either end,
# so such a chunk always has the same tokens.
CHUNKS = regex.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
ENDS_IN_SPACE = regex.compile(f"[{SPACE}]\\Z")
REMEMBERED = 200_000  # words whose tokens a worker keeps at a time
REMEMBERED_LENGTH = 64  # characters of the longest such word
NEVER = 1 << 62


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, are the
    characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Encoder and decoder of one vocabulary file (JSON with a vocabulary and merges).

    Inside, a symbol is a byte's value, or 256 plus the rank of the merge that makes it.
    """

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        table, ids = byte_characters(), spec["model"]["vocab"]
        to_bytes = lambda token: bytes(table[c] for c in token)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        names = {b: c for c, b in table.items()}
        texts = [bytes([b]) for b in range(256)] + [to_bytes(a + b) for a, b in merges]
        self.symbol = {text: s for s, text in enumerate(texts)}
        self.ids = [ids[names[b]] for b in range(256)] + [ids[a + b] for a, b in merges]
        self.length = [len(t) for t in texts]
        self.left = [*range(256), *(self.symbol[to_bytes(a)] for a, _ in merges)]
        self.right = [*range(256), *(self.symbol[to_bytes(b)] for _, b in merges)]
        self.merged = {(self.left[s], self.right[s]): s for s in range(256, len(texts))}
        self.compatible: dict[int, bool] = {}
        self.shorter = [self._longest_prefix(t) for t in texts]
        self.matcher = ahocorasick.Automaton()
        for s, text in enumerate(texts):
            self.matcher.add_word(text.decode("latin-1"), s)
        self.matcher.make_automaton()
        self.pretokens = regex.compile(PRETOKENS)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None
        self.words: dict[str, bytes] = {}
        by_id = {i: texts[s] for s, i in enumerate(self.ids)}
        by_id |= {i: text.encode() for text, i in self.special.items()}
        pieces = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64)
        self.blob = np.frombuffer(b"".join(pieces), np.uint8)

    def _longest_prefix(self, text: bytes) -> int:
        """The longest symbol that starts ``text`` and is shorter, or -1."""
        return next((s for n in range(len(text) - 1, 0, -1)
                     if (s := self.symbol.get(text[:n])) is not None), -1)

    def _can_adjoin(self, a: int, b: int) -> bool:
        """Whether merging the bytes of ``a`` and ``b`` ends with just these two symbols.

        Undoes the merges of both, latest first.  At each step the two symbols at the seam
        existed together until the merges undone last; had they a merge of their own that
        came first, the seam would have closed.  Of equal merges the left one comes first.
        """
        used_a = used_b = NEVER
        while True:
            joined = self.merged.get((a, b), NEVER)
            if joined < used_a and joined <= used_b and joined != NEVER:
                return False
            if a < 256 and b < 256:
                return True
            if a > b:
                used_a, a = a, self.right[a]
            else:
                used_b, b = b, self.left[b]

    def _symbols(self, text: bytes) -> list[int]:
        """Symbols of one pretoken."""
        if (whole := self.symbol.get(text)) is not None and self._whole(whole):
            return [whole]
        longest = [-1] * len(text)
        for end, s in self.matcher.iter(text.decode("latin-1")):
            longest[end + 1 - self.length[s]] = s  # longer matches of a start end later
        out: list[int] = []
        closed = bytearray(len(text) + 1)  # ends from which the rest cannot be encoded
        at, s = 0, longest[0]
        while at < len(text):
            last = out[-1] if out else -1
            while s >= 0:
                if not closed[at + self.length[s]]:
                    if last < 0:
                        break
                    fits = self.compatible.get(last << 32 | s)
                    if fits is None:
                        if len(self.compatible) > REMEMBERED:
                            self.compatible.clear()
                        fits = self.compatible[last << 32 | s] = self._can_adjoin(last, s)
                    if fits:
                        break
                s = self.shorter[s]
            if s >= 0:
                out.append(s)
                at += self.length[s]
                s = longest[at] if at < len(text) else -1
            else:
                closed[at] = 1
                s = out.pop()
                at -= self.length[s]
        return out

    def _whole(self, s: int) -> bool:
        """Whether merging a symbol's bytes gives that one symbol."""
        return s < 256 or self._can_adjoin(self.left[s], self.right[s]) is False

    def _chunk(self, chunk: str) -> bytes:
        letters = chunk[1:] if chunk[0] == " " else chunk
        pieces = [chunk] if letters.isalpha() else self.pretokens.findall(chunk)
        return array("I", [self.ids[s] for p in pieces for s in self._symbols(p.encode())]).tobytes()

    def _word(self, word: str) -> bytes:
        """Tokens of a space and the word after it."""
        packed = self._chunk(" " + word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            self.words[word] = packed
        return packed

    def _plain(self, text: str) -> list[bytes]:
        """Tokens of a text without special tokens.

        Nearly all texts are cut at their spaces.  That is right where each space follows
        another character and precedes one; texts with longer runs of white space before a
        word are cut into chunks instead.
        """
        first, *words = text.split(" ")
        packed = list(map(self.words.get, words))
        if first and not ENDS_IN_SPACE.search(first):
            for i, known in enumerate(packed):
                if known is None:
                    if not words[i] or ENDS_IN_SPACE.search(words[i]):
                        break
                    packed[i] = self._word(words[i])
            else:
                return [b"".join(map(self._chunk, CHUNKS.findall(first))), *packed]
        return list(map(self._chunk, CHUNKS.findall(text)))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text.  Special tokens spelled out in it become their ids."""
        if not any(t in text for t in self.special):
            return np.frombuffer(b"".join(self._plain(text)), "<u4")
        out = []
        for part in self.special_pattern.split(text):
            out += ([array("I", [self.special[part]]).tobytes()] if part in self.special
                    else self._plain(part))
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens spelled out."""
        ids = ids.astype(np.int64)
        starts, ends = self.offsets[ids], self.offsets[ids + 1]
        lengths = ends - starts
        before = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(starts - before, lengths)
        return self.blob[at].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> BytePairCodec:
    """The codec of a vocabulary file's content, built once in each worker process."""
    return BytePairCodec(vocabulary)


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col``, ``token_ids`` array<int>, ``n_tokens`` long of every row.

    A NULL text counts as empty and has no tokens.  Repeated rows are encoded as often as
    they occur.  The vocabulary (a few MB) is read where the query is planned and sent to
    the executors.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def make():
        encode = codec(vocabulary.value).encode

        def run(texts: list) -> tuple[list, list]:
            ids = [encode(t or "") for t in texts]
            return [i.astype(np.int32) for i in ids], [len(i) for i in ids]
        return run

    return map_column(docs, [id_col], text_col, "string", "token_ids array<int>, n_tokens long", make)


def decode_tokens(tokens: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                  ids_col: str = "token_ids") -> DataFrame:
    """``id_col`` and ``text`` of every row of token ids; NULL ids give an empty text."""
    vocabulary = tokens.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def make():
        decode = codec(vocabulary.value).decode
        return lambda rows: ([decode(np.array(r or [], np.int64)) for r in rows],)

    return map_column(tokens, [id_col], ids_col, "array<int>", "text string", make)


def round_trip_digests(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Encode and decode every text, returning digests of both instead of the tokens.

    Columns: ``id_col``, ``n_tokens`` long, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded text in UTF-8), both
    lowercase hex.  A NULL text counts as empty.
    """
    from hashlib import sha256

    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def make():
        own = codec(vocabulary.value)

        def run(texts: list) -> tuple[list, list, list]:
            counts, encoded, decoded = [], [], []
            for text in texts:
                ids = own.encode(text or "")
                counts.append(len(ids))
                encoded.append(sha256(ids.tobytes()).hexdigest())
                decoded.append(sha256(own.decode(ids).encode()).hexdigest())
            return counts, encoded, decoded
        return run

    return map_column(docs, [id_col], text_col, "string",
                      "n_tokens long, ids_sha256 string, decoded_sha256 string", make)
