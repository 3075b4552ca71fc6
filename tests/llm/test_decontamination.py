import hashlib
import re

from facturo.llm.decontamination import contamination


def words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def brute_force(docs, items):
    windows = {}
    for item_id, text in items:
        own = words(text)
        n = min(len(own), 10)
        for i in range(len(own) - n + 1 if n else 0):
            windows.setdefault(n, {}).setdefault(tuple(own[i:i + n]), set()).add(item_id)
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for n, known in windows.items():
            for i in range(len(own) - n + 1):
                if ids := known.get(tuple(own[i:i + n])):
                    found |= ids
                    hit.update(range(i, i + n))
        ids = sorted(str(i) for i in found if i is not None)
        out.append((doc_id, len(own), len(hit), len(ids),
                    hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def check(spark, docs, items):
    got = contamination(docs, items)
    want = brute_force([(r.doc_id, r.text) for r in docs.collect()],
                       [(r.item_id, r.text) for r in items.collect()])
    assert sorted(map(tuple, got.collect()), key=str) == want
    return want


def test_tables_equal_brute_force(spark, root_mid):
    want = check(spark, *(spark.read.parquet(f"{root_mid}/{t}.parquet")
                          for t in ("documents", "benchmark")))
    assert sum(r[-1] for r in want) > 5


def test_odd_rows(spark):
    long = "a b a b a b a b a b a b c d É f"
    docs = [(1, "x " + long.upper() + " y"), (1, "x " + long.upper() + " y"), (2, None), (3, ""),
            (4, "...!"), (None, "!One, TWO three?"), (5, "Kelvin K k"), (6, "a b " * 30),
            (7, "é f one two"), (8, "two three one")]
    items = [(10, long), (9, long), (None, "one two three"), (11, None), (12, "k"), (13, "é f")]
    check(spark, spark.createDataFrame([(*r, 0) for r in docs], "doc_id long, text string, n int"),
          spark.createDataFrame([(*r, 0) for r in items], "item_id long, text string, need int"))
    empty = spark.createDataFrame([], "item_id long, doc_id long, text string")
    assert contamination(empty, empty).collect() == []
