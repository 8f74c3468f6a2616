"""Word-level views of Arrow text columns, computed on whole batches with NumPy.

A word is a run of characters other than the six ASCII white-space characters (space, tab,
line feed, vertical tab, form feed, carriage return).  These are single bytes in UTF-8, so
words are found on the bytes of a whole column at once, without a Python object per word.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\x0b\x0c\r"

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(WHITE_SPACE)] = True

#: Texts are worked on in slices of about this many bytes, so memory follows the slice (or
#: the longest single text), not the batch.  Some steps take 40 times as much, in every worker.
SLICE_BYTES = 1 << 20


def byte_length(text: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose ``column`` holds about ``limit`` bytes."""
    for batch in batches:
        ends = np.cumsum(byte_length(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and the offset where each text starts (and the end).

    A null is an empty text.
    """
    if isinstance(text, pa.ChunkedArray):
        text = text.combine_chunks()
    text = pc.fill_null(text.cast(pa.large_string()), "")
    _, offsets, data = text.buffers()
    if not len(text):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def spans_of(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the maximal runs of ``inside`` bytes within each text."""
    edges = np.zeros(len(inside) + 1, bool)
    edges[1:-1] = inside[1:] != inside[:-1]
    edges[offsets] = True
    at = np.flatnonzero(edges[:-1])
    stop = np.append(at[1:], len(inside))
    solid = inside[at] if len(at) else np.zeros(0, bool)
    starts, ends = at[solid], stop[solid]
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def dictionary_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A number for each span, equal for equal bytes, and the byte strings by number.

    The strings may include a few that are no span (what lies between spans).
    """
    n = len(starts)
    if not n:
        return np.zeros(0, np.int64), pa.array([], pa.large_binary())
    bounds = np.empty(2 * n, np.int64)
    bounds[0::2], bounds[1::2] = starts, ends
    data = np.ascontiguousarray(data)
    cells = pa.Array.from_buffers(pa.large_binary(), 2 * n - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    coded = cells.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False)[0::2].astype(np.int64), coded.dictionary


def hashes_of(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each byte string, the same on every machine."""
    return np.fromiter((xxhash.xxh3_64_intdigest(s) for s in strings.to_pylist()), np.uint64, len(strings))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``offsets``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    upper = (data >= 65) & (data <= 90)
    return data + (upper * np.uint8(32))


def shingle_sets(text: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``words``-word shingles of each text, as sorted 64-bit hashes end to end,
    with the offset where each text's set starts (and the end).

    A-Z are lower-cased.  A text with fewer words has its whole word sequence as its only
    shingle; a text without words (or null) has none.
    """
    data, offsets = text_bytes(text)
    data = lower_ascii(data)
    starts, ends, owner = spans_of(~IS_SPACE[data], offsets)
    codes, strings = dictionary_of(data, starts, ends)
    hashed = hashes_of(strings)[codes] if len(codes) else np.zeros(0, np.uint64)
    counts = np.bincount(owner, minlength=len(text)).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(counts)])
    n = len(hashed)
    rolled = np.zeros(max(0, n - words + 1), np.uint64)
    for k in range(words):
        rolled = mixed(rolled + hashed[k : n - words + 1 + k] + np.uint64(k + 1)) if len(rolled) else rolled
    sets = []
    for i in range(len(text)):
        a, b = first[i], first[i + 1]
        if b - a >= words:
            sets.append(np.unique(rolled[a : b - words + 1]))
        elif b > a:
            sets.append(np.array([xxhash.xxh3_64_intdigest(hashed[a:b].tobytes())], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum(sizes)])
