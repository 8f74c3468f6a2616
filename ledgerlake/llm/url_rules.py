"""Judge URLs by glob rules, all of them at once.

A rule is a glob over a URL's host and path.  The rules are laid end to end as the bits of one
long mask, one bit for every character that a rule still has to see (a Shift-And automaton).
Reading a character of the URL shifts the mask by one and keeps the bits whose rules accept
that character; a ``*`` keeps its bit whatever comes.  The bits left at the end tell which
rules match, so a URL is read once however many rules there are.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import words
from ledgerlake.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: URLs are read side by side up to this many bytes; the rest of a longer one is read alone.
TOGETHER = 2048


@dataclass(frozen=True)
class UrlRule:
    """``action`` (allow or block) for URLs that match ``pattern``.

    The pattern is compared with a dot, the lower-case host and the path: ``.example.com/en/1``.
    ``*`` stands for any characters and ``?`` for one.  Before the pattern's first slash neither
    stands for a slash, so they stay within the host; only a ``*`` at the very end goes on.
    """

    action: str
    pattern: str
    name: str | None = None


def site_rule(action: str, site: str) -> UrlRule:
    """A rule for ``site``, a host and the start of a path, and all subdomains of the host."""
    return UrlRule(action, f"*.{site}*", site)


#: Sites and parts of sites, the longest match first.
SITE_RULES = sorted(
    [
        site_rule("allow", "com/"),
        site_rule("block", "example.com/en/"),
        site_rule("allow", "www.example.com/en/"),
        site_rule("block", "net/es/"),
        site_rule("block", "net/fr/"),
    ],
    key=lambda rule: -len(rule.name),
)
#: What no rule for a site settles: URLs without a host, hosts that sell junk, and pages and
#: files without prose.
GENERAL_RULES = [
    UrlRule("block", pattern)
    for pattern in (
        ". ./* *spam* *casino* *free-bets* *cheap-pills* */login* */cart/* */checkout/* "
        "*/*.jpg */*.png */*.gif */*.zip */*.exe */*.mp3 */*.mp4"
    ).split()
]


class Automaton:
    """Finds the first of ``patterns`` that matches each URL."""

    def __init__(self, patterns: Sequence[str]):
        # Bits that a character lets in from the bit before, and bits that it leaves set.
        enter, stay = [0] * 256, [0] * 256
        any_host = any_path = one_host = one_path = 0
        self.start, self.final = 0, []
        bit = 1
        for pattern in patterns:
            self.start |= bit
            in_host = True
            raw = pattern.encode()
            for at, byte in enumerate(raw):
                if byte == ord("*"):
                    in_host &= at < len(raw) - 1
                    any_host, any_path = (any_host | bit, any_path) if in_host else (any_host, any_path | bit)
                    continue
                bit <<= 1
                if byte == ord("?"):
                    one_host, one_path = (one_host | bit, one_path) if in_host else (one_host, one_path | bit)
                else:
                    enter[byte] |= bit
                    in_host &= byte != ord("/")
            self.final.append(bit)
            bit <<= 1
        for byte in range(256):
            in_host = byte != ord("/")
            stay[byte] |= any_path | any_host * in_host
            one = one_path | one_host * in_host
            if 0x80 <= byte < 0xC0:  # a further byte of a character
                stay[byte] |= one
            else:
                enter[byte] |= one
        self.enter, self.stay = enter, stay
        self.n_words = -(-bit.bit_length() // 64)
        self.enter_words, self.stay_words, self.final_words = map(self.as_words, (enter, stay, self.final))

    def as_words(self, masks: list[int]) -> np.ndarray:
        raw = b"".join(m.to_bytes(8 * self.n_words, "little") for m in masks)
        return np.frombuffer(raw, "<u8").reshape(len(masks), self.n_words)

    def first_match(self, urls: pa.Array) -> np.ndarray:
        """The position of the first matching pattern of each URL, or -1."""
        data, offsets = words.text_bytes(urls)
        length = np.diff(offsets)
        order = np.argsort(-length, kind="stable")
        state = np.repeat(self.as_words([self.start]), len(length), 0)
        left = np.searchsorted(-length[order], -np.arange(min(TOGETHER, length.max(initial=0))), side="left")
        for at, n in enumerate(left.tolist()):  # the n longest URLs have a byte here
            byte = data[offsets[order[:n]] + at]
            now = state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.enter_words[byte]) | (now & self.stay_words[byte])
        for i in np.flatnonzero(length[order] > TOGETHER).tolist():
            now = int.from_bytes(state[i].tobytes(), "little")
            for byte in data[offsets[order[i]] + TOGETHER : offsets[order[i] + 1]].tobytes():
                now = ((now << 1) & self.enter[byte]) | (now & self.stay[byte])
            state[i] = self.as_words([now])[0]
        found = np.full(len(length), -1)
        for i in range(len(self.final) - 1, -1, -1):
            found[order[(state & self.final_words[i]).any(1)]] = i
        return found


def host_of(url: Column) -> Column:
    """The lower-case host: what stands between the first ``://`` and the path; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty if the URL has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, replacing columns of those names.

    Reads ``url``.  The first of ``rules`` that matches decides; ``rule`` is its name, or null
    if it has none.  URLs that no rule matches get ``default``.  A null url, or one without
    ``://``, has an empty host and path and is judged like any other.  Every row keeps its
    place, repeated ones too; an empty table gives an empty result.
    """
    names = pa.array([rule.name for rule in rules] + [None], pa.string())
    actions = pa.array([rule.action for rule in rules] + [default], pa.string())
    automaton = Automaton([rule.pattern for rule in rules])

    @F.arrow_udf("struct<rule string, verdict string>")
    def judged(urls: pa.Array) -> pa.Array:
        found = pa.array(automaton.first_match(urls) % len(names))  # -1 is the last entry
        return pa.StructArray.from_arrays([names.take(found), actions.take(found)], ["rule", "verdict"])

    added = ("host", "path", "rule", "verdict")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in added]
    split = pages.select(*kept, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    found = split.withColumn("rule", judged(F.concat(F.lit("."), "host", "path")))
    return found.withColumn("verdict", F.col("rule.verdict")).withColumn("rule", F.col("rule.rule"))


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on the url of every page of the ``pages`` table."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return judge_urls(pages, [*SITE_RULES, *GENERAL_RULES]).drop("url")
