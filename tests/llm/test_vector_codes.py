"""Vector codes against a plain calculation on small made-up vectors."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from ledgerlake.llm import vector_codes


def plain_codes(rows, entries, rounds):
    kept = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    width = len(next(iter(kept.values()))) // 16
    parts = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(16)] for i, v in kept.items()}
    books = [[parts[i][p] for i in sorted(parts)[:entries]] for p in range(16)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for found in parts.values():
                members[nearest(found[p], book)[1]].append(found[p])
            books[p] = [tuple(sum(c) // len(c) for c in zip(*members[k], strict=True)) if members[k] else e for k, e in enumerate(book)]
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    result, by_label = {}, defaultdict(int)
    for i, _, label in rows:
        found = [nearest(parts[i][p], books[p]) for p in range(16)]
        result[i] = ("".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found))
        by_label[label] += result[i][1]
    return {i: (*result[i], by_label[label], digest) for i, _, label in rows}


@pytest.mark.parametrize(("n", "components", "leaves"), [(400, 32, 50), (30, 16, 4096), (120, 64, 7)])
def test_codes_equal_plain_calculation(spark, scratch, monkeypatch, n, components, leaves):
    monkeypatch.setattr(vector_codes, "LEAVES", leaves)
    monkeypatch.setattr(vector_codes, "SLICE_NUMBERS", 64 * components)
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(0, 0.02, (n, components)), 2)  # few distinct parts and many ties
    rows = [(i * 7 % n, v.tolist(), (None, 0, 1)[i % 3]) for i, v in enumerate(x)]
    odd = [None, [], [None] * components, [math.nan] * components, [math.inf] * components, [0.5], [1e9] * components]
    table = spark.createDataFrame(rows + [(1000 + i, v, 1) for i, v in enumerate(odd)], "vec_id long, embedding array<double>, label int")
    found = vector_codes.compress(table.withColumn("code", table.label), f"{scratch}/w").collect()
    assert len(found) == n
    assert {r["vec_id"]: (r["code"], r["error"], r["label_error"], r["codebooks_sha256"]) for r in found} == plain_codes(rows, 64, 2)


def test_tables_without_vectors_and_repeated_rows(spark, scratch):
    table = spark.createDataFrame([(1, [0.5] * 17, "a"), (1, [0.5] * 17, "a"), (None, [0.1] * 17, None)], "vec_id long, embedding array<float>, label string")
    found = vector_codes.compress(table, f"{scratch}/w").collect()
    assert sorted((r["label"] or "", r["error"], r["label_error"]) for r in found) == [("", 0, 0), ("a", 0, 0), ("a", 0, 0)]
    assert vector_codes.compress(table.limit(0), f"{scratch}/none").collect() == []
