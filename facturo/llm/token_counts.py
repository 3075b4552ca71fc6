"""Token counts of whole texts with a byte-level BPE tokenizer."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.llm.word_hashes import slices

_WHITE = r"\t-\r \x85\xa0  -     　"
#: A run of white space with what follows it.  The tokenizer never joins a
#: character to white space on its right, so texts may be cut between these.
_PIECES = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_REMEMBERED = 500_000
_LONGEST_REMEMBERED = 64


def _counter(path: str):
    """A function from a list of texts to their token counts.

    Lengths of short pieces are remembered, so each is encoded about once per
    task; pieces that are still unknown are encoded together.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    known: dict[str, int] = {}

    def count(texts: list[str]) -> np.ndarray:
        pieces = [_PIECES.findall(text) for text in texts]
        new = list({p for own in pieces for p in own if p not in known})
        if len(known) + len(new) > _REMEMBERED:
            known.clear()
            new = list({p for own in pieces for p in own})
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            known.update(zip(part, map(len, tokenizer.encode_batch_fast(
                part, add_special_tokens=False))))
        totals = np.array([sum(map(known.__getitem__, own)) for own in pieces], np.int64)
        for piece in new:
            if len(piece) > _LONGEST_REMEMBERED:
                del known[piece]
        return totals

    return count


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``tokenizer_path`` names a file of the tokenizers library that every
    worker can read.  Whole texts are counted, without added special tokens;
    texts are encoded in batches of about equal bytes.  NULL counts as empty,
    with 0 bytes and tokens.  Repeated rows each get their row; other columns
    are ignored.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer_path)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                texts = part.column("text").fill_null("")
                yield pa.record_batch(
                    [part.column("doc_id"), pc.binary_length(texts).cast(pa.int64()),
                     pa.array(count(texts.to_pylist()))], ["doc_id", "n_bytes", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text")
            .mapInArrow(measure, f"doc_id {id_type}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
