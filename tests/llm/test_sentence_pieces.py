import os
import random

import numpy as np
from sentencepiece import SentencePieceProcessor

from facturo.llm.sentence_pieces import best_states, decode, encode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_equals_the_library_and_round_trips(spark, root_small):
    rng = random.Random(2)
    # Made-up texts, some without any white space where every cut falls inside a word.
    texts = [None, "", " ", "  two  spaces ", "a\nb\tc", "a" * 700, "ab" * 400, " " * 500,
             "".join(rng.choice("中文字符测试的一是") for _ in range(600)), "🙂é\x00漢 x" * 90,
             "".join(rng.choice("thean ing") for _ in range(3000)),
             "".join(rng.choice("theanig") for _ in range(900))]
    texts += [r.text for r in spark.read.parquet(f"{root_small}/documents.parquet").collect()]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids int")
    library = SentencePieceProcessor(model_file=PATH)
    got = {r.doc_id: r for r in decode(encode(docs, PATH, 300, 120), PATH).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].ids == (None if text is None else library.encode(text)), (i, text[:50])
        assert got[i].text == text


def test_decodes_unknown_and_broken_pieces_like_the_library(spark):
    library = SentencePieceProcessor(model_file=PATH)
    half = library.piece_to_id("<0xE4>")
    rows = [[0, 300, 1], [half, 400], [500, 0], [2], [], [half], [900, 901]]
    got = decode(spark.createDataFrame(list(enumerate(rows)), "doc_id long, ids array<int>"), PATH)
    texts = {r.doc_id: r.text for r in got.collect()}
    assert texts == {i: library.decode(ids) if ids else "" for i, ids in enumerate(rows)}


def test_best_states_follow_the_only_path():
    rng = np.random.default_rng(4)
    sizes = [1, 5, 7, 3, 6, 1]
    path = [int(rng.integers(n)) for n in sizes]
    matrices = [np.full((a, b), -np.inf) for a, b in zip(sizes, sizes[1:])]
    for k, m in enumerate(matrices):
        m[path[k], path[k + 1]] = 0
        m[path[k] - 1, path[k + 1] - 1] = 0 if k in (1, 3) else m[path[k] - 1, path[k + 1] - 1]
    assert best_states(matrices) == path
