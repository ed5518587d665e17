"""Reject web pages by their address alone.

Host and path rules come first: the longest rule that fits a page decides it. Pages
without a rule are judged by a weighted vocabulary. One Aho-Corasick pass over the
address finds all terms that stand between non-letters; strict terms weigh enough to
reject a page alone, soft ones only together: each distinct soft term counts once.

Defined results: a null address, or one without ``://``, has an empty host and path, fits
no rule and is judged by its words (a null one has none, and is allowed).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Terms that reject a page alone.
STRICT_TERMS = (
    "porn", "porno", "pornhub", "xvideos", "xhamster", "xnxx", "xxx", "hentai", "milf", "gangbang",
    "blowjob", "creampie", "camgirl", "camgirls", "sexcam", "sexcams", "escorts", "bestiality",
)
#: Terms that reject a page in company only.
SOFT_TERMS = (
    "adult", "anal", "babes", "betting", "bikini", "boobs", "casino", "cams", "cheat", "crack", "dating",
    "erotic", "escort", "fetish", "gambling", "girls", "hot", "hookup", "jackpot", "keygen", "kinky", "lesbian",
    "naked", "nude", "nudes", "poker", "sex", "sexy", "slots", "strip", "teen", "torrent", "viagra", "warez", "webcam",
)
#: Weights by term, and the weight at which a page is rejected.
VOCABULARY = {**dict.fromkeys(SOFT_TERMS, 1), **dict.fromkeys(STRICT_TERMS, 2)}
REJECT_AT = 2

#: Host and path prefix, and the verdict on pages below them.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of an address."""
    rest = (url or "").partition("://")[2]
    end = min((k for k in map(rest.find, "/?#") if k >= 0), default=len(rest))
    host = rest[:end]
    path = rest[end:].partition("?")[0].partition("#")[0]
    return host if host.islower() else "".join(c.lower() if c.isascii() else c for c in host), path


def find_rule(host: str, path: str, rules: dict[str, dict[str, str]]) -> str | None:
    """The longest rule for the host or a domain above it whose path begins the page's."""
    best = None
    while host:
        for prefix in rules.get(host, ()):
            if path.startswith(prefix) and (best is None or len(host + prefix) > len(best)):
                best = host + prefix
        host = host.partition(".")[2]
    return best


@lru_cache(maxsize=4)
def _matcher(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    matcher = ahocorasick.Automaton()
    for term in terms:
        matcher.add_word(term, term)
    matcher.make_automaton()
    return matcher


def term_weight(url: str, vocabulary: dict[str, int]) -> int:
    """Summed weight of the distinct terms of an address that no letter or digit touches."""
    text = f" {url.lower()} "
    found = set()
    for end, term in _matcher(tuple(vocabulary)).iter(text):
        if not text[end + 1].isalnum() and not text[end - len(term)].isalnum():
            found.add(term)
    return sum(vocabulary[term] for term in found)


def judge_urls(
    pages: DataFrame, rules: dict[str, str] = RULES, vocabulary: dict[str, int] = VOCABULARY, reject_at: int = REJECT_AT
) -> DataFrame:
    """``page_id`` with ``host``, ``path``, the deciding ``rule`` (null if none fits), ``verdict`` and ``term_weight``."""
    by_host: dict[str, dict[str, str]] = {}
    for rule, verdict in rules.items():
        host, _, path = rule.partition("/")
        by_host.setdefault(host, {})[f"/{path}"] = verdict

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = batch.column(1).to_pylist()
            parts = [split_url(url) for url in urls]
            found = [find_rule(host, path, by_host) for host, path in parts]
            weights = [term_weight(url or "", vocabulary) for url in urls]
            verdicts = [rules[r] if r else "block" if w >= reject_at else "allow" for r, w in zip(found, weights)]
            columns = {
                "host": pa.array([p[0] for p in parts], pa.string()), "path": pa.array([p[1] for p in parts], pa.string()),
                "rule": pa.array(found, pa.string()), "verdict": pa.array(verdicts, pa.string()),
                "term_weight": pa.array(weights, pa.int64()),
            }
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns.values()], ["page_id", *columns])

    kind = pages.schema["page_id"].dataType.simpleString()
    schema = f"page_id {kind}, host string, path string, rule string, verdict string, term_weight long"
    return pages.select("page_id", "url").mapInArrow(judge, schema)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the address of every page of the ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
