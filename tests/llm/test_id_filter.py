from facturo.llm.id_filter import split_by_ids, without_ids


def test_no_listed_row_is_lost(spark):
    docs = spark.range(5000).selectExpr("if(id = 7, null, id) doc_id", "id % 3 _other")
    ids = spark.range(0, 5000, 11).toDF("doc_id")
    maybe, rest = split_by_ids(docs, ids)
    want = set(range(0, 5000, 11))
    assert want <= {r.doc_id for r in maybe.collect()} and maybe.count() < len(want) + 50
    assert maybe.count() + rest.count() == 5000
    assert {r.doc_id for r in without_ids(docs, ids).collect()} == (
        {None, *range(5000)} - want - {7})


def test_any_column_name_is_kept(spark):
    names = ["doc_id", "_bucket", "_bits", "_row", "_slot", "_named"]
    docs = spark.createDataFrame([(i, *"abcde") for i in range(6)],
                                 ", ".join(f"{n} {'long' if n == 'doc_id' else 'string'}" for n in names))
    left = without_ids(docs, spark.createDataFrame([(2,)], "doc_id long"))
    assert left.columns == names
    assert sorted(map(tuple, left.collect())) == [(i, *"abcde") for i in (0, 1, 3, 4, 5)]
