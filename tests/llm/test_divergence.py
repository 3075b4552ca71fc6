import re
from collections import Counter, defaultdict

import pytest

from facturo.llm import divergence


def brute_force(rows, min_docs=10, most_terms=10):
    uses, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        uses[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    result = set()

    def apart(p, q):
        return (p - q) ** 2 // (p + q)

    for lang, docs in holders.items():
        kept = [t for t, n in docs.items() if n >= min_docs]
        groups = {s: c for (own, s), c in uses.items() if own == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        of = {s: shares(c) for s, c in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        for source, own in of.items():
            pairs = [(-sum(apart(own[t], other[t]) for t in kept), name.encode())
                     for name, other in of.items() if name != source]
            terms = [(-apart(own[t], whole[t]), t.encode()) for t in kept
                     if groups[source][t] and own[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:most_terms])):
                result |= {(lang, source, part, item.decode(), -value, rank)
                           for rank, (value, item) in enumerate(ranked, 1)}
    return result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, root_small, folder):
    docs = spark.read.parquet(f"{root_small}/../{folder}/documents.parquet")
    rows = divergence.source_divergence(docs).collect()
    want = brute_force(docs.select("text", "lang", "source").collect())
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(divergence, "_CHARACTERS_AT_ONCE", 10)
    monkeypatch.setattr(divergence, "_SUMS_AT_ONCE", 3)
    # Made-up documents: no language, no source, no text, one word only, repeated rows.
    rows = [("a b c É", "en", "one"), ("a b c É", "en", "one"), ("A a a b " * 9, "en", "two"),
            (None, "en", "three"), ("", None, "one"), ("漢字 b", None, None), ("b 漢字", "", "one"),
            ("a c", "en", None), ("c_a1b", "en", "four"), ("1 2", "de", "one"), (None, "de", "two"),
            ("b" * 50, "fr", "alone")]
    docs = spark.createDataFrame([(*r, 5) for r in rows],
                                 "text string, lang string, source string, value int")
    for min_docs in (1, 2, 3):
        got = divergence.source_divergence(docs, min_docs, 2).collect()
        want = brute_force(rows, min_docs, 2)
        assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert divergence.source_divergence(docs.limit(0)).collect() == []
