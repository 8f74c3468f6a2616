"""Operators that compare rows with each other, against brute force on small made-up tables."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import near_duplicates, passages, placement, quality, similar_vectors
from ledgerlake.llm.components import connected_components


def groups_of(nodes, links):
    """The smallest member of each node's group."""
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def words_of(rng, n):
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n)]


def test_components_equal_brute_force(spark):
    rng = random.Random(1)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(30)] + [(7, 7)]
    found = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    nodes = {n for link in links for n in link}
    assert {n: n for n in nodes} | {r["node"]: r["component"] for r in found} == groups_of(nodes, links)


def test_near_duplicates_equal_brute_force(spark, scratch, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 900)  # so that families are cut into blocks
    rng = random.Random(2)
    texts = [None, "", " \n", "One", "one", "ONE two", "one two"]
    for _ in range(6):
        base = words_of(rng, 80)
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(80)] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_shingles string")

    def shingles(text):
        found = (text or "").lower().split()
        return {tuple(found[i : i + 3]) for i in range(max(1, len(found) - 2))} if found else set()

    sets = [shingles(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 85 * len(a | b)]
    found = near_duplicates.near_duplicates(docs, f"{scratch}/w", 3, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == groups_of(range(len(texts)), links)
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(docs.limit(0), f"{scratch}/none").count() == 0


def test_rows_without_an_id_and_repeated_rows_are_documents_too(spark, scratch):
    rng = random.Random(6)
    a, b, c, d = (" ".join(words_of(rng, 60)) for _ in range(4))
    rows = [(None, a, 1), (None, b, 2), (None, b, 3), (5, c, 4), (5, c, 5), (5, d, 6), (None, c + " more", 7), (None, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    kept = near_duplicates.drop_near_duplicates(docs, f"{scratch}/kept").collect()
    assert sorted((r["text"] or "", r["doc_id"]) for r in kept) == sorted([("", None), (a, None), (b, None), (c, 5), (d, 5)])
    found = near_duplicates.near_duplicates(docs, f"{scratch}/groups").collect()
    assert len(found) == 8 and sum(r["kept"] for r in found) == 5
    assert sorted(r["component_id"] or 0 for r in found) == [0, 0, 0, 0, 5, 5, 5, 5]


def test_similar_vectors_against_brute_force(spark, scratch, monkeypatch):
    monkeypatch.setattr(similar_vectors, "BLOCK", 16)  # so that buckets are cut into blocks
    rng = np.random.default_rng(3)
    centres = np.repeat(rng.normal(size=(12, 32)), 25, 0)
    x = [v.tolist() for v in centres + rng.normal(0, 0.22, centres.shape)]
    x += [x[0], x[0], None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0]]
    found = similar_vectors.similar_vectors(spark.createDataFrame(list(enumerate(x)), "vec_id long, embedding array<double>"), f"{scratch}/w")
    found = {r["vec_id"]: r for r in found.collect()}
    unit = np.array(x[:302])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    got = np.array([found[i]["n_links"] for i in range(302)])
    assert len(found) == len(x) and (got <= links).all() and got.sum() >= 0.9 * links.sum() > 0
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(302, len(x)))
    assert found[300]["component_id"] == found[301]["component_id"] == found[0]["component_id"]


def test_pairs_at_the_threshold_are_found_in_tables_of_any_size():
    rng = np.random.default_rng(8)
    for d, hashes in ((64, 2), (64, 4), (200, 4), (384, 4)):
        a, b = rng.normal(size=(2, 400, d))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(1, keepdims=True) * a
        b = 0.9 * a + 0.19**0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
        tables = similar_vectors.tables_for(d, hashes, 0.9)
        x, y = (similar_vectors.bucket_keys(v, hashes, tables) for v in (a, b))
        assert np.mean([len(np.intersect1d(i, j)) > 0 for i, j in zip(x, y, strict=True)]) >= 0.97


def prose(rng, *sentences):
    return " ".join(" ".join(words_of(rng, n)) + "." for n in sentences)


def removed(spark, scratch, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, places string").withColumn("n_words_removed", F.lit("x"))
    found = passages.remove_passages(docs, scratch)
    assert sorted(found.columns) == sorted(docs.columns)
    return sorted(((r["doc_id"] is None, r["doc_id"], r["places"]), r["text"], r["n_words_removed"]) for r in found.collect())


@pytest.mark.parametrize("broadcast", [4_000_000, 0])
def test_a_shared_passage_stays_in_one_document(spark, scratch, monkeypatch, broadcast):
    monkeypatch.setattr(passages, "BROADCAST_PARAGRAPHS", broadcast)
    rng = random.Random(4)
    passage = prose(rng, 12, 30, 4, 4, 25)
    texts = [f"{prose(rng, 12, 9)} {passage} {prose(rng, 12, 20)}" if i < 5 else prose(rng, 30, 3, 40) for i in range(10)]
    texts += [None, ""]
    for factor in (1, 2**59 + 1):  # ids of any size
        found = removed(spark, f"{scratch}/{factor}", [((i - 6) * factor, t, f"{i:02}") for i, t in enumerate(texts)])
        assert [passage in t for _, t, _ in found[:10]] == [True] + [False] * 9
        assert all(t == texts[i] and n == 0 for i, (_, t, n) in enumerate(found) if i not in (1, 2, 3, 4))
        assert all(65 <= n <= 80 and len(t.split()) + n == len(texts[i].split()) for i, (_, t, n) in enumerate(found) if 0 < i < 5)


def test_passages_are_found_wherever_they_stand(spark, scratch):
    rng = random.Random(9)
    passages_of = [
        words_of(rng, 60),  # in the middle of a sentence
        prose(rng, *[3] * 20).split(),  # short sentences
        "\n".join(" ".join(words_of(rng, 2)) for _ in range(30)).split(" "),
        [*words_of(rng, 30), "changed", *words_of(rng, 30)],
    ]
    phrases = " and ".join(" ".join(passages_of[3][i : i + 5]) for i in range(0, 60, 6))
    rows = [(0, phrases, "")]  # an earlier text that quotes much of a passage is not its original
    for i in range(40):
        passage = [w if w != "changed" else f"changed{i}" for w in passages_of[i % 4]]
        rows.append((i + 1, " ".join([*words_of(rng, 35), *passage, *words_of(rng, 35)]), ""))
    found = removed(spark, scratch, rows)
    assert [n for _, _, n in found[:5]] == [0] * 5
    assert min(n for _, _, n in found[5:]) >= passages.MIN_PASSAGE and max(n for _, _, n in found[5:]) <= 61


def test_near_copies_always_share_a_key():
    rng = random.Random(5)
    texts = []
    for _ in range(1500):
        text = words_of(rng, 16)
        texts += [" ".join(text) + ".", " ".join([*text[:-1], "changed"]) + "."]
    found = passages.paragraphs_of(pa.array(texts))
    keys, offsets = passages.minhash_keys(found)
    keys = [set(k.tolist()) for k in np.split(keys, offsets[1:-1])]
    sets = [set(s.tolist()) for s in np.split(found.shingles, found.first_shingle[1:])]
    holders = {}
    for i, shingles in enumerate(sets):
        for shingle in shingles:
            holders.setdefault(shingle, []).append(i)
    pairs = {(a, b) for held in holders.values() for a in held for b in held if a < b}
    near = [(a, b) for a, b in pairs if 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]) and sets[a] != sets[b]]
    assert len(near) > 100
    assert all(keys[a] & keys[b] for a, b in near)


@pytest.mark.parametrize("together", [4096, 5])
def test_all_near_copies_in_a_bucket_are_linked(spark, monkeypatch, together):
    monkeypatch.setattr(passages, "BLOCK_PARAGRAPHS", together)
    rng = random.Random(3)
    sets = {}
    for i in range(60):  # the ends of the bucket, 0 and 59, are like no other paragraph
        kind = 1000 * (i % 7 if 0 < i < 59 else 100 + i)
        sets[i] = sorted({7, *range(kind, kind + 20)} - {kind + rng.randrange(20), kind + rng.randrange(20)})
    members = spark.createDataFrame([(1, i, 0, 59) for i in sets], "key long, exact long, low long, high long")
    found = passages.near_copies(members, spark.createDataFrame(list(sets.items()), "exact long, shingles array<long>"))
    similar = [(a, b) for a in sets for b in sets if a < b and 10 * len({*sets[a]} & {*sets[b]}) >= 8 * len({*sets[a], *sets[b]})]
    links = [tuple(r) for r in found.collect()]
    assert {tuple(sorted(link)) for link in links} <= set(similar)
    assert groups_of(sets, links) == groups_of(sets, similar)


def test_texts_that_share_an_id_lose_only_what_is_copied(spark, scratch):
    rng = random.Random(7)
    shared, own = prose(rng, 15, 15, 15), prose(rng, 20, 20, 20)
    rows = [(1, shared, "a"), (2, shared, "b"), (2, own, "c"), (2, own, "d"), (None, own, "e"), (None, prose(rng, 40), "f")]
    found = {places: (text, n) for (_, _, places), text, n in removed(spark, scratch, rows)}
    assert found == {"a": (shared, 0), "b": ("", 45), "c": (own, 0), "d": (own, 0), "e": ("", 60), "f": (rows[5][1], 0)}


def test_only_copied_text_between_copied_sentences_goes(spark, scratch):
    rng = random.Random(7)
    first, last = prose(rng, 15, 30), prose(rng, 30, 15)
    lines = ["\n".join(" ".join(words_of(rng, 3)) for _ in range(n)) for n in (40, 40, 2)]
    found = removed(spark, scratch, [(i, f"{first}\n{line}\n{last}", "") for i, line in enumerate(lines)])
    assert found[0][2] == 0 and all(60 <= n <= 90 for _, _, n in found[1:])
    assert all(line in text for line, (_, text, _) in zip(lines, found, strict=True))


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(20)]
    before, after = placement.lookup_table(names, 5003), placement.lookup_table(names[:-1], 5003)
    sizes = np.bincount(before)
    assert sizes.max() - sizes.min() <= 1
    assert np.mean([a == b for a, b in zip(before, after, strict=True) if b != 19 and a != 19]) > 0.8
    docs = spark.createDataFrame([(i % 50 or None, str(i), "x") for i in range(400)], "doc_id long, text string, shard string")
    placed = placement.place(docs, names, F.col("doc_id"), F.col("text"), 5003)
    assert placed.count() == 400
    assert placed.where("doc_id is not null").groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0


def test_quality_is_learnt_and_holds_on_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(words_of(rng, 60)) if i % 3 else " ".join(w + "$$$" for w in words_of(rng, 60)), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None, None), (601, "", None)], "doc_id long, text string, quality int")
    found = quality.quality_scores(docs, quality.fit_on_labels(docs.drop("quality"), docs)).join(docs, "doc_id").collect()
    held = [r for r in found if r["held_out"] and r["quality"] is not None]
    assert len(found) == 602 and all(0 <= r["score"] <= 1 for r in found)
    assert len(held) > 50 and np.mean([r["predicted"] == r["quality"] for r in held]) > 0.97
