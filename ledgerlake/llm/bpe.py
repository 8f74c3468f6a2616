"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings of text form a monoid: two encoded neighbours can be joined without encoding all
of their text again.  ``encode_match`` splits a byte string in halves, encodes each, and
joins them by encoding a window around the boundary anew.  The window grows until the tokens
outside it are proven stable: a token sequence is the BPE encoding of its text exactly if
every two neighbours are the encoding of theirs, so it is enough that the tokens on both
edges of the window pass that test.  Decoding concatenates the tokens' bytes.
"""

import base64
import hashlib
import heapq
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import words
from ledgerlake.llm.pieces import SLICE_BYTES, PieceEncoder, vocabulary_path
from ledgerlake.sources.tables import read_table

#: How this vocabulary's texts are split before encoding.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Strings up to this many bytes are leaves of the tree, merged directly.
LEAF_BYTES = 6

#: Remembered leaves and neighbour tests of a worker; beyond it they start anew.
REMEMBERED = 300_000

SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 text and a number."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class TreeEncoder:
    """Encode and decode by the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens: list[bytes] = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.split = regex.compile(pattern)
        self.leaves: dict[bytes, list[int]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def merge(self, text: bytes) -> list[int]:
        """The encoding of a byte string by merging its lowest-ranked pair, leftmost first."""
        if len(text) > 48:
            return self.merge_long(text)
        parts = [text[i : i + 1] for i in range(len(text))]
        rank = self.ranks.get
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                r = rank(parts[i] + parts[i + 1])
                if r is not None and (best is None or r < best):
                    best, at = r, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def merge_long(self, text: bytes) -> list[int]:
        """As ``merge``, with a heap of pairs over a linked list: n log n for n bytes."""
        n = len(text)
        end = list(range(1, n + 1))  # of the part that starts here
        previous = list(range(-1, n - 1))
        alive = [True] * n
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            j = end[i]
            if j < n:
                r = self.ranks.get(text[i : end[j]])
                if r is not None:
                    heapq.heappush(heap, (r, i, end[j]))

        for i in range(n):
            offer(i)
        while heap:
            _, i, stop = heapq.heappop(heap)
            j = end[i]
            if not alive[i] or j >= n or end[j] != stop:
                continue
            alive[j] = False
            end[i] = stop
            if stop < n:
                previous[stop] = i
            offer(i)
            if previous[i] >= 0:
                offer(previous[i])
        out, i = [], 0
        while i < n:
            out.append(self.ranks[text[i : end[i]]])
            i = end[i]
        return out

    def stable(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are the encoding of their text."""
        known = self.pairs.get((left, right))
        if known is None:
            known = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
            if len(self.pairs) > REMEMBERED:
                self.pairs.clear()
            self.pairs[left, right] = known
        return known

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring encoded strings' text."""
        if not left or not right or self.stable(left[-1], right[0]):
            return left + right
        take_left = take_right = 1
        while True:
            window = self.merge(self.decode(left[-take_left:] + right[:take_right]))
            left_done = take_left >= len(left) or self.stable(left[-take_left - 1], window[0])
            right_done = take_right >= len(right) or self.stable(window[-1], right[take_right])
            if left_done and right_done:
                return left[:-take_left] + window + right[take_right:]
            take_left = take_left if left_done else min(2 * take_left, len(left))
            take_right = take_right if right_done else min(2 * take_right, len(right))

    def reduce(self, text: bytes) -> list[int]:
        if len(text) > LEAF_BYTES:
            half = len(text) // 2
            return self.join(self.reduce(text[:half]), self.reduce(text[half:]))
        known = self.leaves.get(text)
        if known is None:
            if len(self.leaves) > REMEMBERED:
                self.leaves.clear()
            known = self.leaves[text] = self.merge(text)
        return known

    def encode_match(self, text: bytes) -> list[int]:
        """The ids of one match of the split pattern; a match that is a token is that token."""
        whole = self.ranks.get(text)
        return self.reduce(text) if whole is None else [whole]

    def encode(self, text: str) -> list[int]:
        """The ids of a text; matches of the split pattern never merge, so they just concatenate."""
        return [i for match in self.split.findall(text) for i in self.encode_match(match.encode())]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)  # a worker keeps what it has learnt for its next tasks
def tree_encoder(ranks_path: str) -> tuple[TreeEncoder, PieceEncoder]:
    tree = TreeEncoder(read_ranks(ranks_path))
    return tree, PieceEncoder(lambda pieces: [array("I", tree.encode(p.decode())).tobytes() for p in pieces])


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """One row per document: ``n_tokens``, the SHA-256 of its ids as little-endian unsigned
    32-bit integers, and the SHA-256 of the bytes that the ids decode to.

    Reads ``doc_id`` and ``text`` only.  A null text is encoded as empty.  Repeated rows give
    a row each; an empty table gives an empty result.  ``ranks_path`` must be readable on the
    executors.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, encoder = tree_encoder(ranks_path)
        for batch in words.slices(batches, limit=SLICE_BYTES):
            ids, offsets = encoder(batch.column("text"))
            ids = ids.astype("<u4")
            ends = offsets.tolist()
            texts = [ids[a:b] for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(offsets)),
                    pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                    pa.array([hashlib.sha256(tree.decode(t.tolist())).hexdigest() for t in texts], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(rows, SCHEMA)


def document_encodings(spark: SparkSession, tables: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode the whole ``documents`` table, by default with the 50k byte-level
    ranks of TOKENIZER_DIR."""
    return encode_and_decode(
        read_table(spark, tables, "documents"), ranks_path or vocabulary_path("byte_bpe_50k.tiktoken")
    )
