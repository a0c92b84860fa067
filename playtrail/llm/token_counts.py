"""Token counts of whole texts, as a tokenizer file's own library gives them.

Only lengths leave the Arrow function.  Texts are cut where no token can
reach across, equal cuts are encoded once, and the encoder gets batches of
about equal bytes, so neither a very long text nor a batch of long texts
needs more memory than others.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.llm.words import small_batches

BATCH_BYTES = 1 << 20
REMEMBERED = 200_000
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """A small model file, from the Spark driver's disk or from any store that Spark reads."""
    if os.path.exists(path):
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def splits_at_spaces(config: dict) -> bool:
    """Whether a tokenizer never joins what stands before a single space with what follows.

    True for byte-level tokenizers with the usual split pattern, in which a
    space can only begin a token, unless something rewrites the text first or
    an added token holds white space or strips it.
    """
    pre = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre.get("type") == "ByteLevel"
        and pre.get("use_regex", True)
        and not pre.get("add_prefix_space")
        and not any(re.search(r"\s", t["content"]) or t.get("lstrip") or t.get("rstrip") for t in config.get("added_tokens", []))
    )


def cut_text(text: str) -> list[str]:
    """Cut before every single space that stands between two characters other than white space."""
    first, *rest = _SAFE_SPACE.split(text)
    return [first, *[" " + x for x in rest]]


def length_counter(model: bytes, kind: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to token counts, and whether texts may be cut at spaces."""
    if kind == "model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)], False
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], splits_at_spaces(json.loads(model))


def in_batches(texts: list[str], most: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Consecutive runs of texts of about ``most`` characters; a longer text is a run by itself."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > most:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text) + 16
    if run:
        yield run


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` of UTF-8 and ``n_tokens``.

    Special tokens are not added; their strings inside a text count as the
    tokenizer's library counts them by default.  A null text counts as empty,
    with 0 bytes and 0 tokens; repeated rows are counted each; other columns
    are left out.  ``tokenizer_path`` is a ``.json`` or a ``.model`` file.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(read_bytes(spark, tokenizer_path))
    kind = tokenizer_path.rsplit(".", 1)[-1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        lengths_of, may_cut = length_counter(model.value, kind)
        known: dict[str, int] = {}
        for batch in small_batches(batches):
            tokens = []
            for run in in_batches([x or "" for x in batch.column(1).to_pylist()]):
                cuts = [cut_text(x) if may_cut else [x] for x in run]
                if len(known) > REMEMBERED:
                    known.clear()
                new = list({x for parts in cuts for x in parts if x not in known})
                for some in in_batches(new):
                    known.update(zip(some, lengths_of(some)))
                tokens += [sum(map(known.__getitem__, parts)) for parts in cuts]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(np.array(tokens, np.int64))], names=["id", "n_bytes", "n_tokens"])

    kind_of_id = docs.schema[id_col].dataType.simpleString()
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    return slim.mapInArrow(count, f"id {kind_of_id}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
