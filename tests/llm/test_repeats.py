import os

from facturo.llm.repeats import repeated_passages, without_repeated_passages

# Made-up passage of 60 words in five sentences.
PASSAGE = " ".join(f"Été{s} " + " ".join(f"s{s}w{i}" for i in range(11)) + "." for s in range(5))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, start int")


def test_pasted_passage_goes_and_offsets_stay(spark):
    docs = frame(spark, [(3, f"Own first words {PASSAGE} and an end"),
                         (5, f"naïve other text {PASSAGE} goes on.\nShort. Short. Short."),
                         (7, "Short. Short. And clean."), (8, None), (9, ""), (None, PASSAGE)])
    rows = without_repeated_passages(docs).collect()
    assert [r.doc_id for r in rows] == [5]
    row = rows[0]
    assert row.text == "naïve other text goes on.\nShort. Short. Short."
    original = f"naïve other text {PASSAGE} goes on.\nShort. Short. Short.".encode()
    assert original[row.removed[0].start:row.removed[0].end].decode() == PASSAGE + " "
    assert b"".join(original[s.start:s.end] for s in row.kept).decode() == row.text


def test_copies_within_one_text_and_whole_copies(spark):
    docs = frame(spark, [(1, PASSAGE + "\n" + PASSAGE), (2, PASSAGE), (2, PASSAGE)])
    found = sorted(tuple(r) for r in repeated_passages(docs).collect())
    size = len(PASSAGE.encode())
    assert found == [(1, size + 1, 2 * size + 1, 60), (2, 0, size, 60)]
    assert {r.text for r in without_repeated_passages(docs).collect()} == {PASSAGE + "\n", ""}


def test_no_rows(spark):
    assert without_repeated_passages(frame(spark, [])).collect() == []


def test_script_without_spaces(spark):
    # Made-up text: eight sentences of twelve characters.
    passage = "".join(f"今天天气很好我们去公园{c}。" for c in "一二三四五六七八")
    docs = frame(spark, [(1, f"第一篇。{passage}"), (2, f"另外两章。{passage}完了")])
    assert [(r.doc_id, r.text) for r in without_repeated_passages(docs).collect()] == [
        (2, "另外两章。完了")]


def test_passages_cut_anywhere_and_whole_lines(spark):
    # Made-up text without capitals or sentence ends.
    words = [f"w{i}" for i in range(200)]
    line = " ".join(f"line{i}" for i in range(12))
    docs = frame(spark, [(1, " ".join(words) + "\n" + line),
                         (2, "some own words " + " ".join(words[33:74]) + " and more\n" + line),
                         (3, "some other words " + " ".join(words[50:89]) + " are too few"),
                         (4, "again " * 100)])
    got = {r.doc_id: r.text for r in without_repeated_passages(docs).collect()}
    assert got == {2: "some own words and more\n", 4: "again " * 40}


def test_only_the_repeats_stay_on_disk(spark):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(folder))
    found = repeated_passages(frame(spark, [(1, PASSAGE), (2, PASSAGE)]))
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}
    assert left == {"repeats"} and found.count() == 1
