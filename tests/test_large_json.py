"""One large JSON array cut anywhere, against Python's own parser (made-up elements)."""

import json
import random

import pytest

from ledgerlake.plans.history_file import load_history_file
from ledgerlake.sources.large_json import read_large_array

ODD = ['}', '{', '"', '\\', '\\"', '}, {', '[', ']', 'é}日', '\\\\', '"}', 'a' * 300, '']


@pytest.fixture
def small_blocks(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("size", [1 << 27, 5000, 700, 97])
def test_elements_are_the_same_wherever_the_file_is_cut(spark, scratch, small_blocks, size):
    rng = random.Random(size)
    elements = []
    for i in range(200):
        element = {"n": i, "text": "".join(rng.choices(ODD, k=rng.randrange(5)))}
        if i % 7 == 0:
            element["more"] = {"a": [{"b": rng.choice(ODD)}, {}], "c": {"d": {}}}
        elements.append(element if i % 11 else {})
    with open(f"{scratch}/array.json", "w", encoding="utf-8") as out:
        out.write(" [ " + rng.choice([",", " , "]).join(json.dumps(e, ensure_ascii=i % 2 == 0) for i, e in enumerate(elements)) + " ]\n")
    small_blocks(size)
    found = read_large_array(spark, f"{scratch}/array.json")
    assert size > 700 or found.rdd.getNumPartitions() > 4
    assert {r.position: json.loads(r.element) for r in found.collect()} == dict(enumerate(elements))


@pytest.mark.parametrize("text", ["[]", " [ ]\n", "[{}]"])
def test_arrays_of_few_elements(spark, scratch, text):
    with open(f"{scratch}/array.json", "w") as out:
        out.write(text)
    assert [r.element for r in read_large_array(spark, f"{scratch}/array.json").collect()] == ["{}"] * text.count("{")


def test_elements_with_braces_in_one_block_take_no_further_scan(spark, scratch):
    elements = [{"n": i, "text": "}" * (i % 3), "more": {"a": [{}]} if i % 2 else None} for i in range(30)]
    with open(f"{scratch}/array.json", "w") as out:
        json.dump(elements, out)
    found = read_large_array(spark, f"{scratch}/array.json")
    assert found._jdf.queryExecution().executedPlan().toString().count("Scan text") == 1
    assert {r.position: json.loads(r.element) for r in found.collect()} == dict(enumerate(elements))


@pytest.mark.parametrize("size", [1 << 27, 40])
def test_an_element_cut_off_by_the_end_of_the_file_is_kept(spark, scratch, small_blocks, size):
    # Made up for the test: a file that was not written to its end.
    with open(f"{scratch}/array.json", "w") as out:
        out.write('[{"n": 0}, {"n": 1, "more": {"a": "}"}, "text": "a long text }, that never ends')
    small_blocks(size)
    found = {r.position: r.element for r in read_large_array(spark, f"{scratch}/array.json").collect()}
    assert found == {0: '{"n": 0}', 1: '{"n": 1, "more": {"a": "}"}, "text": "a long text }, that never ends}'}


def test_history_is_cleaned_and_bad_elements_fail(spark, scratch):
    sale = {"seller_id": 1, "product_id": 2, "quantity": 2, "price": 1.5, "status": "Shipped", "date": "2025-07-01", "time": "10:00:00"}
    for name, last in (("good", {**sale, "coupon": "}"}), ("bad", {**sale, "quantity": "x"})):
        with open(f"{scratch}/{name}.json", "w") as out:
            json.dump([sale, {**sale, "status": "CANCELLED"}, last], out)
    loaded = load_history_file(spark, f"{scratch}/good.json", f"{scratch}/good").collect()
    assert sorted((r.position, r.revenue, r.category) for r in loaded) == [(0, 3.0, None), (2, 3.0, None)]
    with pytest.raises(Exception, match="payload 2 is not a well-typed"):
        load_history_file(spark, f"{scratch}/bad.json", f"{scratch}/bad")
