import os
import random

import pytest

from facturo.llm import line_dedup
from facturo.llm.line_dedup import _many_edits_within, edits_within, repeated_lines, without_repeated_lines
from facturo.session import stored

# Made-up line of 250 words.
LONG = " ".join(f"word{i}" for i in range(250))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 7) for i, t in rows],
                                 "doc_id long, text string, kept_line int")


def test_exact_and_near_lines(spark):
    docs = frame(spark, [
        (1, f"a line of its own here\n{LONG}\nshort one"),
        (2, f"{LONG.upper()}!\nsomething else that stays right here\nshort one"),
        (3, LONG.replace("word7 ", "wird7 ")),
        (4, None), (5, ""), (6, "\n\n"), (None, LONG),
        (8, "two lines that are the same\nTwo lines -- that are the same")])
    found = {tuple(r) for r in repeated_lines(docs).collect()}
    assert found == {(2, 0, 1, 1), (3, 0, 1, 1), (8, 1, 8, 0)}
    left = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert left == {1: f"a line of its own here\n{LONG}\nshort one",
                    2: "something else that stays right here\nshort one",
                    4: None, 5: "", 6: "\n\n", None: LONG, 8: "two lines that are the same"}


def test_no_rows_and_repeated_rows(spark):
    assert repeated_lines(frame(spark, [])).collect() == []
    twice = frame(spark, [(1, LONG), (1, LONG)])
    assert without_repeated_lines(twice).count() == 2


def test_very_long_line(spark):
    text = " ".join(f"w{i}" for i in range(70_000))
    docs = frame(spark, [(1, text), (2, text + " end"), (3, "x " + text)])
    assert {r.doc_id for r in repeated_lines(docs).collect()} == {2, 3}


def test_edits_within_equals_full_table():
    rng = random.Random(1)
    for _ in range(3000):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randrange(9))) for _ in "12")
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, above = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        for within in (edits_within, _many_edits_within):
            assert [within(a, b, k) for k in range(9)] == [row[-1] <= k for k in range(9)]


def test_share_of_edits_counts_at_any_length(spark):
    rng = random.Random(2)
    line = " ".join(str(rng.randrange(10**5, 10**6)) for _ in range(3600))
    other = list(line)
    for i in range(0, len(line), 80):
        other[i + (other[i] == " ")] = "x"
    docs = frame(spark, [(1, line), (2, "".join(other))])
    assert [r.doc_id for r in repeated_lines(docs).collect()] == [2]
    assert not edits_within(line, "".join(other), 300)


@pytest.mark.parametrize("n_words", [5, 8, 14, 30, 60])
def test_most_near_lines_are_found_at_every_length(spark, n_words):
    # Made-up words; each second line has as many changed letters as 90 percent allow.
    rng = random.Random(n_words)
    rows, allowed = [], 0
    for i in range(150):
        line = " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(
            rng.randrange(4, 9))) for _ in range(n_words))
        word = rng.choice(line.split())
        edits = min(len(line) // 10, len(word))
        rows += [(2 * i, line), (2 * i + 1, line.replace(word, "0" * edits + word[edits:], 1))]
        allowed += edits_within(line, rows[-1][1], len(line) // 10)
    found = {(r.doc_id, r.kept_doc_id) for r in repeated_lines(frame(spark, rows)).collect()}
    assert allowed == 150 and all(a == b + 1 and b % 2 == 0 for a, b in found)
    assert len(found) >= 0.93 * allowed


def test_scripts_without_spaces(spark):
    chinese, thai = "今天的天气很好我们一起去公园散步吧", "วันนี้อากาศดีมากเราไปเดินเล่นกัน"
    docs = frame(spark, [(1, f"{chinese}\n{thai}\n你好"), (2, f"你好\n{thai}\n{chinese}"),
                         (3, chinese.replace("公", "花"))])
    assert {tuple(r) for r in repeated_lines(docs).collect()} == {
        (2, 1, 1, 1), (2, 2, 1, 0), (3, 0, 1, 0)}


def test_each_distinct_line_is_described_once(spark, monkeypatch):
    tables = {}

    def note(df, purpose, **more):
        tables[purpose] = stored(df, purpose, **more)
        return tables[purpose]

    monkeypatch.setattr(line_dedup, "stored", note)
    # Made-up lines: three equal ones and another.
    docs = spark.createDataFrame([(1, "one two three four five\nsix seven eight nine ten"),
                                  (2, "One two, three four five\none two three four five")],
                                 "doc_id long, text string")
    found = {tuple(r) for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {(2, 0, 1, 0), (2, 1, 1, 0)}
    described = tables["first-lines"].select("first.doc_id", "first.line", "n", "keys").collect()
    assert {(r.doc_id, r.line, r.n, len(r["keys"])) for r in described} == {(1, 0, 3, 16),
                                                                        (1, 1, 1, 16)}


def test_keys_are_stored_for_distinct_lines_only(spark):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(folder))
    line = "one two three four five six"
    docs = spark.createDataFrame([(1, line), (2, line)], "doc_id long, text string")
    assert [tuple(r) for r in repeated_lines(docs).collect()] == [(2, 0, 1, 0)]
    with_keys = [name for name in set(os.listdir(folder)) - before
                 if "keys" in spark.read.parquet(f"{folder}/{name}").columns]
    assert [name.rsplit("-", 1)[0] for name in with_keys] == ["first-lines"]
