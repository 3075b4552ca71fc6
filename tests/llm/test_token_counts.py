import os

from tokenizers import Tokenizer

from facturo.llm.token_counts import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "  a  b ", "It's  we'll\n\n x\t\ty", "a<|endoftext|>b <|endoftext|>", "\x1c!\x1c a",
       "é  b  c", "漢字かな" * 50, "x" * 5000, " 　. 12 34a5", "\r\n a\r\n", "🙂 🙂🙂​ z"]


def test_equals_the_library_on_whole_texts(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)],
                                 "doc_id long, text string, n_tokens int")
    whole = Tokenizer.from_file(PATH)
    for row in token_counts(docs, PATH, 4).collect():
        text = ODD[row.doc_id] or ""
        n = len(whole.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 4)


def test_tables(spark, root_small):
    docs = spark.read.parquet(f"{root_small}/documents.parquet")
    whole = Tokenizer.from_file(PATH)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in token_counts(docs, PATH).collect():
        assert row.n_tokens == len(whole.encode(texts[row.doc_id], add_special_tokens=False).ids)
