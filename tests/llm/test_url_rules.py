"""URL rules against regular expressions of the same meaning, on made-up URLs."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import url_rules

parts = st.lists(st.sampled_from(["a", "b", "é", "/", "*", "?", ".", "ab/", "*b", "*"]), max_size=8).map("".join)
urls = st.lists(st.sampled_from(["a", "b", "é", "/", ".", "ab/", "日", "\n"]), max_size=12).map("".join)


def as_expression(pattern):
    found, in_host = "", True
    for at, c in enumerate(pattern):
        in_host &= c != "/" and not (c == "*" and at == len(pattern) - 1)
        any_one = "[^/]" if in_host else "(?s:.)"
        found += any_one + "*" if c == "*" else any_one if c == "?" else re.escape(c)
    return re.compile(found)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(parts, max_size=30), st.lists(urls, min_size=1, max_size=6))
def test_matches_equal_regular_expressions(patterns, some):
    expected = [next((i for i, p in enumerate(patterns) if as_expression(p).fullmatch(u)), -1) for u in some]
    assert url_rules.Automaton(patterns).first_match(pa.array(some)).tolist() == expected


def test_urls_longer_than_what_is_read_side_by_side():
    automaton = url_rules.Automaton(["*/*x", "*/*/" + "y" * 90 + "?", "*/*z"])
    long = ["h/" + "é" * 3000 + end for end in ("/x", "/" + "y" * 91, "z", "")]
    assert automaton.first_match(pa.array([*long, "h/x", None, ""])).tolist() == [0, 1, 2, -1, 0, -1, -1]


def test_the_longest_rule_for_a_site_decides(spark):
    judged = {
        "https://WWW.Example.com/en/1?x=/es/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://m.example.com/fr/en/": ("m.example.com", "/fr/en/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://com/": ("com", "/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://a.org/b.com/": ("a.org", "/b.com/", None, "allow"),
        "x://a.net/es/#y": ("a.net", "/es/", "net/es/", "block"),
        "http://a.net?/es/": ("a.net", "", None, "allow"),
        "http://Ä.spam-site.org/": ("Ä.spam-site.org", "/", None, "block"),
        "http://a.org/photo.jpg": ("a.org", "/photo.jpg", None, "block"),
        "a.com/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    rows = [(i, url, "x") for i, url in enumerate([*judged, None])]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    rules = [*url_rules.SITE_RULES, *url_rules.GENERAL_RULES]
    found = url_rules.judge_urls(pages, rules)
    assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert {r["url"]: tuple(r)[2:] for r in found.collect()} == judged and found.count() == len(rows)
    assert url_rules.judge_urls(pages.limit(0), rules).collect() == []
