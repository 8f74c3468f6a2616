"""Drawing documents like a target, against a plain calculation on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from ledgerlake.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text):
    found = WORD.findall((text or "").translate(UPPER))
    return found, [zlib.crc32(f.encode()) % 10000 for f in [*found, *map(" ".join, zip(found, found[1:], strict=False))]]


def plain_draw(docs, target, percent):
    source, wanted = Counter(), Counter()
    for _, text in docs:
        source.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    all_source, all_wanted = source.total() + 10000, wanted.total() + 10000
    rows, scores = {}, []
    for doc_id, text in docs:
        found, buckets = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = (len(buckets), weight, score)
        if len(found) >= 20:
            scores.append((-score, doc_id))
    rank = {doc_id: n for n, (_, doc_id) in enumerate(sorted(scores)[: len(scores) * percent // 100], 1)}
    return {doc_id: (*row, rank.get(doc_id)) for doc_id, row in rows.items()}


@pytest.mark.parametrize("percent", [0, 25, 100])
def test_draw_equals_plain_calculation(spark, scratch, percent):
    rng = random.Random(1)
    vocabulary = ["the", "Of", "É", "naïve", "x1", "日本", "a" * 39, "b" * 40, "c" * 41, "d" * 300, "İ"]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=rng.randrange(60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "-"), (-5, "the " * 30)]
    target = ["The x1 of the naïve", None, "日本 é"]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, rank string").repartition(5)
    found = importance.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), scratch + "/w", percent).collect()
    assert len(found) == len(docs)
    assert {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in found} == plain_draw(docs, target, percent)


def test_equal_rows_are_drawn_one_by_one(spark, scratch):
    rows = [(i, "word " * 20) for i in (4, 4, 4, 4, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for percent in (25, 50, 75):
        found = importance.resample(docs, docs, f"{scratch}/{percent}", percent).collect()
        assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 8 * percent // 100 + 1)) and len(found) == 8
    assert importance.resample(docs.limit(0), docs, f"{scratch}/none").collect() == []
    assert len(importance.resample(docs, docs.limit(0), f"{scratch}/no-target").collect()) == 8
