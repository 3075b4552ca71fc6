import random
import re
import zlib
from collections import Counter

from facturo.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def neighbours(words):
    """The near words of each word, from all ways to blank out or delete one letter."""
    blanked, found = {}, {w: set() for w in words}
    for word in words:
        for i in range(len(word)):
            blanked.setdefault(word[:i] + "?" + word[i + 1:], []).append(word)
            shorter = word[:i] + word[i + 1:]
            if shorter in found:
                found[shorter].add(word)
                found[word].add(shorter)
    for alike in blanked.values():
        for word in alike:
            found[word].update(w for w in alike if w != word)
    return found


def expected_variants(words, times=5):
    form, result = {}, {}
    for word, others in neighbours(words).items():
        best = min(others, key=lambda w: (-words[w], w), default=None)
        form[word] = best if best and words[best] >= times * words[word] else None
        result[word] = (len(others), words[best] if form[word] else None)
    for word, (n_near, form_n) in result.items():
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, words[word], n_near, form_n


def test_groups_of_any_size_give_the_same_near_words(spark):
    # Made-up words over few letters, so that many are near and letters repeat.
    rng = random.Random(11)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 9))): rng.randint(1, 900)
             for _ in range(700)}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    want = set()
    for word in words:
        others = [(-m, w) for w, m in words.items() if near(word, w)]
        if others:
            want.add((word, len(others), min(others)[1], -min(others)[0]))
    for group in (2, 30, 4096):
        got = spelling.most_frequent_near(table, group).collect()
        assert {(r.word, r.n_near, r.best, r.best_n) for r in got} == want
        assert len(got) == len(want)


def counts(rows):
    total = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            total[run[:h % len(run)] + run[h % len(run) + 1:] if h % 199 == 0 else run] += 1
    return {w: n for w, n in total.items() if len(w) >= 6 and n >= 5}


def test_tables(spark, root_mid):
    docs = spark.read.parquet(f"{root_mid}/documents.parquet")
    want = counts([(r.doc_id, r.text) for r in docs.collect()])
    rows = spelling.spelling_variants(spelling.word_counts(docs, 199)).collect()
    assert len(rows) == len(want)
    assert {tuple(r) for r in rows} == set(expected_variants(want))


def test_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_CHARACTERS_AT_ONCE", 10)
    rows = [(1, None), (2, ""), (3, "Straße STRAßE École, école École1école" * 3),
            (4, "x" * 3000 + " " + "receive " * 40), (5, "recieve receiv " * 6), (5, "recieve " * 6)]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows],
                                 "doc_id long, text string, word string")
    got = {r.word: r.n for r in spelling.word_counts(docs, 199).collect()}
    assert got == counts(rows)
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).collect() == []
    plain = {r.word: r for r in spelling.spelling_variants(spelling.word_counts(docs)).collect()}
    assert plain["receiv"].form == plain["receiv"].root == "receive" and plain["receiv"].n == 6
