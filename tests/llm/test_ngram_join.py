import random
import re

from facturo.llm import ngram_join
from facturo.llm.ngram_join import shingle_frequencies, similar_documents
from facturo.session import stored
from tests.test_components import smallest_reachable


def brute_force(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^ \t\n\v\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        full = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}
        sets[doc_id] = full or ({tuple(words)} if words else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    part = smallest_reachable(links)
    return {(i, len(s), part.get(i, i)) for i, s in sets.items()}


def test_equals_brute_force(spark):
    # Made-up texts: copies, light and heavy edits, and odd rows.
    rng = random.Random(5)
    vocabulary = ["w%d" % i for i in range(60)]
    rows = []
    for group in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([8, 40, 200]))]
        for _ in range(rng.choice([1, 3, 12])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows) * 3 + 1, " ".join(words)))
    rows += [(9000, None), (9001, ""), (9002, " \n"), (9003, "One two"), (9004, "one TWO"),
             (9005, "É x y z"), (9006, "é x y z")]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows],
                                 "doc_id long, text string, component_id string")
    for width, percent in ((3, 90), (5, 80)):
        got = {tuple(r) for r in similar_documents(docs, width, percent).collect()}
        assert got == brute_force(rows, width, percent)


def test_repeated_rows_no_id_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d")],
                                 "doc_id long, text string")
    got = sorted(map(tuple, similar_documents(docs).collect()), key=str)
    assert got == [(1, 1, 1), (1, 1, 1), (None, 1, None)]
    assert similar_documents(docs.limit(0)).collect() == []


def test_counts_of_any_size(spark):
    # Made-up texts: one shingle in 300 documents, another in two.
    docs = spark.createDataFrame([("a b c",)] * 300 + [("d e f",)] * 2, "text string").coalesce(1)
    table = shingle_frequencies(docs, 3)
    assert sorted(table[table > 0].tolist()) == [2, 300]


def test_whole_sets_are_never_stored(spark, monkeypatch):
    tables = {}

    def note(df, purpose, **more):
        tables[purpose] = [name for name, kind in df.dtypes if kind == "array<bigint>"]
        return stored(df, purpose, **more)

    monkeypatch.setattr(ngram_join, "stored", note)
    # Made-up texts that differ in the last word.
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text + " x"), (2, text + " y")], "doc_id long, text string")
    assert {r.component_id for r in similar_documents(docs, 3, 90).collect()} == {1}
    assert "texts" in tables
    assert {p for p, arrays in tables.items() if arrays} == {"signatures"}
