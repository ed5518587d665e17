"""Distances between sources against sums over every term, on documents that the tests make up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from gradeline.llm import source_divergence as divergence


def brute_force(rows, min_docs, top):
    lower = lambda t: re.sub("[A-Z]", lambda m: m.group().lower(), t)
    count, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [lower(t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        count[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    found = set()
    for lang in {g[0] for g in count}:
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]
        groups = {s: {t: c[t] for t in kept} for (l, s), c in count.items() if l == lang}
        whole = {t: sum(g[t] for g in groups.values()) for t in kept}
        share = lambda g: {t: 1 + 10**9 * (g[t] + 2) // (sum(g.values()) + 2 * len(kept)) for t in kept}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        shares, q = {s: share(g) for s, g in groups.items()}, share(whole)
        for s, p in shares.items():
            pairs = [(-sum(f(p[t], o[t]) for t in kept), other) for other, o in shares.items() if other != s]
            apart = [(-f(p[t], q[t]), t) for t in kept if groups[s][t] and p[t] > q[t]]
            for part, items in (("pair", sorted(pairs, key=lambda x: (x[0], x[1].encode()))), ("term", sorted(apart, key=lambda x: (x[0], x[1].encode()))[:top])):
                found |= {(lang, s, part, item, -value, k) for k, (value, item) in enumerate(items, 1)}
    return found


def made_up_documents(n, sources):
    chance = random.Random(11)
    terms = ["Word", "word", "é", "É", "漢字", "x1y", "_", "Ab-c"] + [chr(97 + k // 26) + chr(97 + k % 26) for k in range(300)]
    rows = [(None, None, None), ("", "en", "quiet"), ("solo", "xx", "only"), ("1 2 3", "yy", "a"), ("4", "yy", None)]
    for _ in range(n):
        source = chance.choice(sources)
        words = chance.choices(terms, [1 / (1 + (k + len(source or "")) % 40) for k in range(len(terms))], k=chance.randrange(40))
        rows.append((chance.choice([" ", ",", "\n"]).join(words), chance.choice(["en", "en", "en", "de", None]), source))
    return rows + rows[-20:]


@pytest.mark.parametrize("tile", [(256, 8192), (2, 100)])
def test_equals_sums_over_every_term(spark, tile):
    rows = made_up_documents(400, ["web", "books", "", None, "forum", "código"])
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(5)
    found = divergence.source_divergence(spark, docs, 10, 10, tile).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == brute_force(rows, 10, 10)


def test_counts_beyond_64_bits_of_arithmetic(spark):
    share = spark.createDataFrame([(10**13, 3 * 10**13, 10**9)], "n long, total long, v long").select(divergence._share("n", "total", "v"))
    assert share.first()[0] == 1 + 10**9 * (10**13 + 2) // (3 * 10**13 + 2 * 10**9)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string, term string")
    assert divergence.source_divergence(spark, docs).count() == 0
