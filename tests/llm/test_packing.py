import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from facturo.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts with unusual white space, signs and special tokens.
ODD = [None, "", " ", "  a  b ", "It's we'll5 a1b2, (c3)\n\n x'lla\t\ty", "a<|endoftext|>b <|endoftext|>5",
       "\x1c!\x1c  a", "é  b  c", "à   b   c　 d \u0085  e «  f", "漢字かな" * 50,
       "x" * 5000, "a \0between words\0 b", "🙂 🙂🙂 z", "one two three " * 3000]


def expected_ids(texts):
    whole = Tokenizer.from_file(PATH)
    return [whole.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]


def check(rows, ids_of, size):
    """All pieces of all rows are there, and fill sequences without gaps or overlaps."""
    filled, of_row = {}, {}
    for r in rows:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
        of_row.setdefault(r.doc_id, []).append(r)
    assert of_row.keys() == ids_of.keys()
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= size
    for doc_id, parts in of_row.items():
        ids, at = np.array(ids_of[doc_id], "<u4"), 0
        parts.sort(key=lambda r: r.piece)
        assert [r.piece for r in parts] == list(range(-(-len(ids) // size)))
        for r in parts:
            assert r.start == at and (r.piece == 0 or r.length == size)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    return len(filled)


def test_odd_texts_give_back_their_ids(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(ODD)],
                                 "doc_id long, text string, offset int")
    want = dict(enumerate(expected_ids(ODD)))
    pieces = packing.token_pieces(docs, PATH, 64)
    packed = packing.pack(pieces.drop("ids"), 64)
    rows = packed.collect()
    n = check(rows, want, 64)
    total = sum(map(len, want.values()))
    assert n <= total / 64 + 2
    made = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist()
            for r in packing.sequences(packed, pieces).collect()}
    for r in rows:
        assert (made[r.sequence_id][r.offset:r.offset + r.length]
                == want[r.doc_id][r.start:r.start + r.length])


def test_repeated_rows_no_id_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id int, text string")
    packed = packing.pack(packing.token_pieces(docs, PATH, with_ids=False))
    rows = packed.orderBy("offset").collect()
    assert [r.offset for r in rows] == [0, 3, 6] and len({r.sequence_id for r in rows}) == 1
    assert packing.pack(packing.token_pieces(docs.limit(0), PATH)).collect() == []


def test_tables_need_hardly_more_than_the_least_number(spark, root_mid):
    docs = spark.read.parquet(f"{root_mid}/documents.parquet")
    texts = docs.select("doc_id", F.col("text")).collect()
    want = dict(zip([r.doc_id for r in texts], expected_ids([r.text for r in texts])))
    packed = packing.pack(packing.token_pieces(docs, PATH, with_ids=False))
    least = -(-sum(map(len, want.values())) // 2048)
    assert check(packed.collect(), want, 2048) <= least + 2


def test_each_piece_goes_where_squares_become_smallest():
    rng = np.random.default_rng(3)
    lengths, size = rng.integers(1, 40, 300), 40
    sequence, offset = packing.place(lengths, size)
    left = {}
    for at in np.argsort(-lengths, kind="stable"):
        length, own = lengths[at], sequence[at]

        def squares(choice):
            rooms = {**left, choice: left.get(choice, size) - length}
            counts = np.bincount([r for r in rooms.values() if r], minlength=1)
            return int((counts ** 2).sum())

        fits = [s for s, room in left.items() if room >= length]
        assert (own in fits) == bool(fits)
        assert not fits or squares(own) == min(map(squares, fits))
        assert offset[at] == size - left.get(own, size)
        left[own] = left.get(own, size) - length
