"""The audit of sources against plain Python."""

import re
from collections import Counter, defaultdict

import pytest

from driftline.llm import divergence, jobs


def audited(rows, least_docs=10, top=10):
    """What the audit returns for (text, lang, source) rows, word by word."""
    uses, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        uses[lang, source].update(words)
        docs[lang].update(set(words))
        sources[lang].add(source)
    result = []
    for lang, names in sources.items():
        kept = [w for w, n in docs[lang].items() if n >= least_docs]
        whole = sum((uses[lang, s] for s in names), Counter())

        def shares(counts):
            size = sum(counts[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10 ** 9 * (counts[w] + 2) // size for w in kept}

        share, overall = {s: shares(uses[lang, s]) for s in names}, shares(whole)
        distance = lambda p, q: (p - q) ** 2 // (p + q)
        for s in names:
            pairs = [(t, sum(distance(share[s][w], share[t][w]) for w in kept)) for t in names if t != s]
            terms = [(w, distance(share[s][w], overall[w])) for w in kept if uses[lang, s][w] and share[s][w] > overall[w]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                result += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(items)]
    return sorted(result)


def test_small_corpus_with_odd_rows(spark):
    rows = [("Éa b-c the The", "en", "x"), ("the a1b 'zz", "en", "y"), (None, "en", "z"), ("the b", None, None),
            ("", "fr", "x"), ("12 !", "fr", "y"), ("the the b 梦", "en", "x"), ("b " * 50_000, "en", "z"), ("b", "en", "z"), ("b", "en", "z")]
    docs = spark.createDataFrame([(*r, "other") for r in rows], "text string, lang string, source string, term string").repartition(3)
    got = sorted(map(tuple, divergence.audit_sources(docs, least_docs=2, top=2).collect()))
    assert got == audited(rows, 2, 2)
    assert {r[2] for r in got} == {"pair", "term"} and ("fr", "x", "pair", "y", 0, 1) in got


def test_counts_passed_on_early_and_cut_tables_change_nothing(spark, odd, monkeypatch):
    docs = jobs.documents(spark, odd)
    want = audited([(r.text, r.lang, r.source) for r in docs.select("text", "lang", "source").collect()])
    assert sorted(map(tuple, jobs.source_divergence(spark, odd).collect())) == want and len(want) > 1000
    monkeypatch.setattr(divergence, "CELLS", 50)
    assert sorted(map(tuple, jobs.source_divergence(spark, odd).collect())) == want


@pytest.mark.parametrize("least", [1, 2])
def test_empty_table_has_no_rows(spark, least):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.audit_sources(docs, least_docs=least).collect() == []
