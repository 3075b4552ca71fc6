from facturo.llm.licenses import NOTICES, align, license_notices, license_texts


def test_alignment_recurses_into_gaps():
    a, b = "x a b x c x d".split(), "x a b x q x d".split()
    assert align(a, b) == [(0, 0), (1, 1), (2, 2), (3, 3), (5, 5), (6, 6)]
    assert align([], b) == [] and align("c b a".split(), "a b c".split()) in (
        [(0, 2)], [(1, 1)], [(2, 0)])


def test_notices(spark):
    apache, gpl = NOTICES["Apache-2.0"], NOTICES["GPL-3.0-only"]
    rows = [(1, f"Some words. {apache} More."), (2, f"{apache}\n{apache}\n{gpl.upper()}"),
            (3, "the license of a version"), (4, None), (5, ""), (None, NOTICES["MIT"]),
            (7, "filler words here " * 50_000 + gpl.replace("work", "thing"))]
    docs = spark.createDataFrame([(*r, "x") for r in rows],
                                 "doc_id long, text string, license string")
    got = license_notices(docs).collect()
    assert sorted((str(r.doc_id), r.license) for r in got) == sorted(
        [("1", "Apache-2.0"), ("2", "Apache-2.0"), ("2", "Apache-2.0"), ("2", "GPL-3.0-only"),
         ("None", "MIT"), ("7", "GPL-3.0-only")])
    one = next(r for r in got if r.doc_id == 1)
    assert rows[0][1][one.start_char:one.end_char] + "." == apache and one.coverage == 1


def test_tables(spark, root_mid):
    docs = spark.read.parquet(f"{root_mid}/documents.parquet")
    got = {(r.doc_id, r.license) for r in license_notices(docs).collect()}
    want = {(r.doc_id, n) for r in docs.collect() for n, t in NOTICES.items() if t in r.text}
    assert got == want and want


def test_full_texts_and_headers(spark):
    texts = license_texts()
    assert len(texts) >= 20
    rows = [(i, f"Own words before.\n{text}\nAnd some after it.") for i, (_, text) in enumerate(texts)]
    mit = dict(texts)["MIT"]
    rows += [(100, "# " + mit.replace("\n", "\n# ").replace("AUTHORS", "WRITERS")), (101, mit + mit)]
    got = {}
    for r in license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got.setdefault(r.doc_id, []).append(r)
    for i, (name, text) in enumerate(texts):
        best = max(got[i], key=lambda r: r.end_char - r.start_char)
        assert best.license == name and best.coverage > 0.9, (name, got[i])
        assert best.end_char - best.start_char > 0.9 * len(text.strip())
    assert [r.license for r in got[100]] == ["MIT"] and got[100][0].coverage < 1
    assert [r.license for r in got[101]] == ["MIT", "MIT"]
