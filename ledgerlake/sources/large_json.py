"""One huge JSON array on a single line, read by many tasks.

Spark gives a multi-line JSON document to one task.  Here the file is read as text that ends its
lines at every ``}``, which Spark splits into blocks like any other text file.  Whether such a
piece ends an element of the array depends on all text before it: a brace may stand inside a
string or a nested object.  So the file is scanned twice:

1. Every block is scanned as if it began outside a string, and as if it began inside one, and
   sums up what it does: whether it ends inside a string, how much deeper in braces, and how
   often it closed an object at each depth.
2. These summaries, one per block, tell in turn how every block really begins, and at which
   element.  Knowing that, each block cuts its own text into elements.

An element that holds several braces may begin in one block and end in another.  Only if the file has
such elements is it scanned once more, and their pieces are shuffled; no other text is.  Spark's own
parser reads the elements.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Elements, or what a block holds of one that is not ``whole`` in it; each lacks its last brace.
FOUND = pa.schema([("position", pa.int64()), ("block", pa.int64()), ("whole", pa.bool_()), ("text", pa.string())])


class State(NamedTuple):
    """Where a reader stands in the array."""

    inside: int = 0  # 1 within a string
    depth: int = 0  # objects open
    position: int = 0  # elements complete


def scan(text: pa.Array, inside: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For pieces that follow each other, each of which ends before a brace: whether that brace is
    inside a string, the objects each piece opens, and how much deeper it leads with its brace."""
    text = pc.replace_substring_regex(text, r"(?s)\\.", "")
    ends = (inside + np.cumsum(pc.count_substring(text, '"').to_numpy())) % 2
    begins = pa.array(np.concatenate([[inside], ends[:-1]]) == 1)
    text = pc.if_else(begins, pc.binary_join_element_wise('"', text, ""), text)
    opened = pc.count_substring(pc.replace_substring_regex(text, r'"[^"]*("|\z)', ""), "{").to_numpy().astype(np.int64)
    return ends, opened, opened - (ends == 0)


def by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array]]:
    """The pieces of text in the batches, never of two blocks at once."""
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for a, b in zip(edges, edges[1:], strict=False):
            if a < b:
                yield int(blocks[a]), batch.column("value").slice(a, b - a)


def summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[tuple[int, int], tuple[int, int, Counter]] = {}
    for block, text in by_block(batches):
        for start in (0, 1):
            inside, depth, closed = found.get((block, start), (start, 0, Counter()))
            ends, _, deeper = scan(text, inside)
            depths = depth + np.cumsum(deeper)
            closed.update(depths[ends == 0].tolist())
            found[block, start] = (int(ends[-1]), int(depths[-1]), closed)
    rows = [(*key, inside, depth, list(closed), list(closed.values())) for key, (inside, depth, closed) in found.items()]
    schema = pa.schema(
        [(c, pa.int64()) for c in ("block", "start", "inside", "depth")] + [(c, pa.list_(pa.int64())) for c in ("depths", "times")]
    )
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)


def block_starts(pieces: DataFrame) -> dict[int, State]:
    """How every block of the file begins; there is one for each task that reads it."""
    schema = "block long, start long, inside long, depth long, depths array<long>, times array<long>"
    found = {(r.block, r.start): r for r in pieces.mapInArrow(summaries, schema).collect()}
    state, starts = State(), {}
    for block in sorted({block for block, _ in found}):
        starts[block] = state
        done = found[block, state.inside]
        # An object is an element if closing it leads back to depth 0.
        complete = sum(n for depth, n in zip(done.depths, done.times, strict=True) if state.depth + depth == 0)
        state = State(done.inside, state.depth + done.depth, state.position + complete)
    return starts


def read_large_array(spark: SparkSession, path: str) -> DataFrame:
    """``position`` (from 0) and ``element``, the text of each object in the JSON array at ``path``.

    The file must not be compressed.  An empty array gives no rows.
    """
    text = spark.read.option("lineSep", "}").text(path)
    pieces = text.select("value", F.col("_metadata.file_block_start").alias("block"))
    starts = block_starts(pieces)

    # These blocks begin within an element of an earlier one.
    continuing = {block for block, state in starts.items() if state.inside or state.depth}

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(FOUND.names, row, strict=True)) for row in found], FOUND)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in groupby(by_block(batches), key=itemgetter(0)):
            state = starts[block]
            continued = state.position if block in continuing else None
            begun: list[str] = []  # the pieces so far of an element that holds several braces
            for _, text in texts:
                ends, opened, deeper = scan(text, state.inside)
                depth = state.depth + np.cumsum(deeper)
                complete = (ends == 0) & (depth == 0)
                position = state.position + np.cumsum(complete) - complete
                state = State(int(ends[-1]), int(depth[-1]), int(position[-1] + complete[-1]))
                fresh = depth - deeper == 0  # outside all objects, so what it opens is an element
                single = fresh & complete
                n = int(single.sum())
                arrays = [pa.array(position[single]), pa.array(np.full(n, block)), pa.array(np.full(n, True)), text.filter(pa.array(single))]
                yield pa.RecordBatch.from_arrays(arrays, FOUND.names)
                several = ~single & (~fresh | (opened > 0))  # leaves out what follows the last element
                joined = []
                for at, done, piece in zip(position[several].tolist(), complete[several], text.filter(pa.array(several)).to_pylist(), strict=True):
                    begun.append(piece)
                    if done:
                        joined.append((at, block, at != continued, "}".join(begun)))
                        begun = []
                yield rows(joined)
            if begun:
                yield rows([(state.position, block, block == max(starts) and state.position != continued, "}".join(begun))])

    found = pieces.mapInArrow(cut, "position long, block long, whole boolean, text string")
    if continuing:
        parts = F.array_sort(F.collect_list(F.struct("block", "text")))
        joined = found.where("not whole").groupBy("position").agg(F.array_join(parts.getField("text"), "}").alias("text"))
        # Not a filter: Spark would merge it with a reader's own, and show that incomplete elements.
        whole = found.select("position", F.explode(F.when(F.col("whole"), F.array("text"))).alias("text"))
        found = whole.union(joined)
    return found.select("position", F.concat(F.regexp_replace("text", r"\A[\s,\[]+", ""), F.lit("}")).alias("element"))
