"""Encode whole texts by encoding each distinct piece once.

BPE tokenizers first split a text and encode the parts on their own.  No part holds a
white-space character after another character, and none holds a comma, full stop or the like
after a letter.  So a text may be cut there: encoding the pieces one by one gives the ids of
the whole text.  Natural text repeats its pieces (mostly a space and a word), so an encoder
is asked only for pieces it has not seen, and the ids of a text are gathered with NumPy.
"""

import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from ledgerlake.llm import words

#: Pieces remembered by one worker (about 200 MB); beyond it the memory starts anew, which
#: costs time only.
REMEMBERED = 1_000_000

#: A larger slice repeats fewer pieces of the slice before.
SLICE_BYTES = 12 << 20

IS_LETTER = np.zeros(256, bool)
IS_LETTER[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
#: Marks that no special token of the vocabularies contains.
IS_MARK = np.zeros(256, bool)
IS_MARK[list(b",.!?;:")] = True


def cut_into_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the pieces, and the number of pieces before each text (and the end)."""
    n = len(data)
    at = np.flatnonzero(words.IS_SPACE[data])
    at = at[at > 0]
    before = data[at - 1]
    safe = ~words.IS_SPACE[before] & ~((before >= 0x1C) & (before <= 0x1F))
    # White space outside ASCII is written with two or three bytes; keep such runs whole.
    wide = before >= 0x80
    second, third = data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    safe &= ~(wide & (second == 0xC2) & ((before == 0x85) | (before == 0xA0)))
    safe &= ~(wide & np.isin(third, (0xE1, 0xE2, 0xE3)) & np.isin(second, (0x80, 0x81, 0x9A)))
    cut = np.zeros(n + 1, bool)
    cut[at[safe]] = True
    cut[1:n] |= IS_MARK[data[1:]] & IS_LETTER[data[:-1]]
    cut[offsets] = True
    cut[n] = False
    starts = np.flatnonzero(cut[:n])
    return starts, np.searchsorted(starts, offsets, side="left")


class PieceEncoder:
    """Ids of texts, by a function that encodes byte strings, each to packed 32-bit ids."""

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]]):
        self.encode = encode
        self.known: dict[bytes, bytes] = {}

    def __call__(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offset where each text's ids start."""
        data, offsets = words.text_bytes(text)
        starts, firsts = cut_into_pieces(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(text) + 1, np.int64)
        bounds = np.append(starts, len(data))
        cells = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        codes = cells.indices.to_numpy(zero_copy_only=False)
        distinct = cells.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [p for p in distinct if p not in self.known]
        self.known.update(zip(new, self.encode(new), strict=True))
        found = [self.known[p] for p in distinct]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = np.frombuffer(b"".join(found), np.uint32)
        first_id = np.cumsum(sizes) - sizes
        lengths = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        gathered = ids[np.repeat(first_id[codes] - ends[:-1], lengths) + np.arange(ends[-1])]
        return gathered, ends[firsts]


@lru_cache(maxsize=4)  # a worker keeps what it has learnt for its next tasks
def library_encoder(path: str) -> PieceEncoder:
    """Encode with the ``tokenizers`` library and the vocabulary file at ``path``, adding no
    special tokens; special strings inside a text are matched, as is the library's default."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_alone(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def encode_joined(texts: list[str]) -> list[bytes]:
        """Encode the pieces as one text and tell their ids apart by position: much less
        overhead than one call each."""
        found = tokenizer.encode_batch(["".join(texts)], add_special_tokens=False)[0]
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        at = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids))
        stops = (4 * np.searchsorted(at, ends, side="left")).tolist()
        ids = array("I", found.ids).tobytes()
        return [ids[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def encode(pieces: list[bytes]) -> list[bytes]:
        texts = [p.decode() for p in pieces]
        # Pieces that begin with a space and end with another character may stand in a row.
        joined = [i for i, t in enumerate(texts) if t[0] == " " and not t[-1].isspace()]
        out = [b""] * len(texts)
        for k in range(0, len(joined), 1000):
            some = joined[k : k + 1000]
            for i, ids in zip(some, encode_joined([texts[i] for i in some]), strict=True):
                out[i] = ids
        alone = sorted(set(range(len(texts))).difference(joined))
        for i, ids in zip(alone, encode_alone([texts[i] for i in alone]), strict=True):
            out[i] = ids
        return out

    return PieceEncoder(encode)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The vocabulary file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
