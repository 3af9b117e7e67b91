"""Exact token counts at every prefix of a text.

One pass stores how many tokens each prefix of a document has.  Questions
about budgets and truncation ("how much of this fits 1,024 tokens?") are then
lookups; nothing is encoded again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.llm import tokens
from linefold.llm.arrays import slices, text_column
from linefold.sources.tables import read_table


def _counts(content: str, limit: int, keep_table: bool):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = tokens.prefix_counts(content)
        for batch in batches:
            data, offsets = text_column(batch.column("text"))
            for a, b in slices(offsets):
                part, cuts = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                plain = tokens.cut_points_are_plain(part, cuts).tolist()
                texts = tokens.texts_of(batch.column("text").slice(a, b - a))
                found: list[str] = []
                for text, simple in zip(texts, plain):
                    found += tokens.pieces(text, simple)
                table = memory.of(found)
                size = np.fromiter(map(len, table), np.int64, len(table)) // 4
                counts = np.frombuffer(b"".join(table), np.int32).astype(np.int64)
                ends = np.cumsum(size)
                # The count before a piece is that of all pieces before it in its text.
                total = np.append(0, np.cumsum(counts[ends - 1]))
                counts += np.repeat(total[:-1], size)
                chars = np.append(0, np.cumsum([len(x) for x in texts]))
                starts = np.append(0, counts)[chars[:-1]]
                starts[chars[:-1] == 0] = 0
                counts -= np.repeat(starts, np.diff(chars))
                fitting = np.append(0, np.where(counts <= limit, np.arange(1, len(counts) + 1), 0))
                fits = np.maximum(np.maximum.accumulate(fitting)[chars[1:]] - chars[:-1], 0)
                n_tokens = np.append(0, counts)[chars[1:]] * (np.diff(chars) > 0)
                out = {"doc_id": batch.column("doc_id").slice(a, b - a),
                       "n_bytes": np.diff(cuts), "n_tokens": n_tokens, "fitting_chars": fits}
                if keep_table:
                    out["prefix_tokens"] = pa.ListArray.from_arrays(
                        pa.array(chars, pa.int32()), pa.array(counts, pa.int32()))
                yield pa.RecordBatch.from_pydict(out)

    return task


def count_tokens(docs: DataFrame, limit: int, tokenizer_file: str | None = None,
                 keep_table: bool = False) -> DataFrame:
    """Token counts of whole texts, and how many characters fit ``limit`` tokens.

    Returns doc_id, n_bytes, n_tokens and fitting_chars (the longest prefix of
    at most ``limit`` tokens) for each row of ``docs``; other columns are
    ignored.  With ``keep_table``, prefix_tokens has the count after each
    character.  Counts are those of the byte-level BPE ``tokenizer_file``,
    without added tokens.  A null text is empty and has none.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_bytes long, n_tokens long, fitting_chars long"
    return docs.select("doc_id", "text").mapInArrow(
        _counts(tokens.tokenizer_json(tokenizer_file), limit, keep_table),
        schema + (", prefix_tokens array<int>" if keep_table else ""))


def token_counts_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether a 1,024-token window is too short for it."""
    counted = count_tokens(read_table(spark, root, "documents"), limit=1024)
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars")
