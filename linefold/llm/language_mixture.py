"""Language identification that allows for several languages in one text.

Each language is a model of hashed byte trigrams, learned from labelled
documents.  A text is a mixture: every word comes from one language, and
expectation-maximisation finds the shares.  A language stays in the set only
if leaving it out would cost more likelihood than the penalty for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linefold.llm.arrays import Words, slices, text_column
from linefold.llm.ngrams import buckets, count_by_class
from linefold.sources.tables import read_table

UNKNOWN = "und"
ROUNDS = 8
#: Everything but a-z and characters outside ASCII separates words.
NOT_LETTER = np.ones(256, dtype=bool)
NOT_LETTER[97:123] = NOT_LETTER[128:] = False


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Buckets of trigrams, by the position after their first byte; separators are equal."""
    plain = np.full(len(data) + 2, 32, dtype=np.uint8)
    plain[1:-1] = np.where(NOT_LETTER[data], 32, data)
    return buckets(plain, 3)


def _labelled(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    data, offsets = text_column(batch.column("text"))
    languages = np.array(batch.column("lang").to_pylist(), dtype=object)
    for a, b in slices(offsets):
        part = data[offsets[a]:offsets[b]]
        found = _trigrams(part)
        owner = np.repeat(np.arange(a, b), np.diff(offsets[a:b + 1]))
        for language in set(languages[a:b]):
            mine = (languages == language)[owner] & ~NOT_LETTER[part]
            yield language, found[mine]


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-likelihood of each bucket in each, from text and lang."""
    counts = count_by_class(docs.where("lang IS NOT NULL"), "lang", _labelled)
    names = sorted(counts)
    table = np.stack([counts[x] for x in names], axis=1) + 0.1 if names else np.zeros((1, 0))
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def mixtures(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The share of each language in each text; all 0 for a text without words."""
    out = np.zeros((len(offsets) - 1, table.shape[1]), dtype=np.float32)
    words = Words(data, offsets, NOT_LETTER)
    size = np.diff(words.first)
    some = size > 0
    if not some.any():
        return out
    first, size = words.first[:-1][some], size[some]
    letters = np.flatnonzero(~NOT_LETTER[data])
    found = table[_trigrams(data)[letters]]
    likely = np.add.reduceat(found, np.searchsorted(letters, words.start), axis=0)
    likely -= likely.max(axis=1, keepdims=True)
    np.exp(np.maximum(likely, -30), out=likely)
    allowed = np.ones((len(size), table.shape[1]), dtype=np.float32)
    shares = allowed / table.shape[1]

    def improve(shares: np.ndarray) -> np.ndarray:
        for _ in range(ROUNDS):
            part = likely * np.repeat(shares, size, axis=0)
            part /= part.sum(axis=1, keepdims=True)
            shares = np.add.reduceat(part, first, axis=0) / size[:, None]
        return shares

    shares = improve(shares)
    fit = likely * np.repeat(shares, size, axis=0)
    whole = fit.sum(axis=1)
    penalty = np.log(size + 1.0)
    for i in range(table.shape[1]):
        rest = np.log(np.maximum(whole - fit[:, i], 1e-30) / whole)
        loss = -np.add.reduceat(rest, first) + size * np.log(np.maximum(1 - shares[:, i], 1e-9))
        allowed[:, i] = (loss > penalty) | (shares[:, i] == shares.max(axis=1))
    shares = shares * allowed + 1e-9 * allowed
    out[some] = improve(shares / shares.sum(axis=1, keepdims=True))
    return out


def _predict(names: list[str], table: np.ndarray):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = np.array([*names, UNKNOWN], dtype=object)
        for batch in batches:
            *own, lowered, has_letter = batch.columns
            data, offsets = text_column(lowered)
            for a, b in slices(offsets):
                part, cuts = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                shares = mixtures(part, cuts, table) if names else np.zeros((b - a, 1))
                known = (shares.max(axis=1) > 0) & has_letter.slice(
                    a, b - a).fill_null(False).to_numpy(zero_copy_only=False)
                best = np.where(known, shares.argmax(axis=1), len(names))
                columns = {n: x.slice(a, b - a) for n, x in zip(batch.schema.names, own)}
                yield pa.RecordBatch.from_pydict(columns | {
                    "lang_pred": pa.array(labels[best], pa.string()),
                    "score": np.where(known, np.minimum(shares.max(axis=1), 1), 0.0).astype(float),
                    "languages": pa.array(
                        [[names[i] for i in np.flatnonzero(row > 1e-3)] if ok else []
                         for row, ok in zip(shares, known)], pa.list_(pa.string()))})

    return task


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add lang_pred, score and languages to ``docs``, learning from ``labelled``.

    ``labelled`` has text and lang.  lang_pred is the language with the largest
    share, score that share, languages the set that was selected.  A text that
    is null or has no letter, or for which nothing could be learned, gets
    ``und``, 0 and no languages.  Columns of ``docs`` with these names are
    replaced.
    """
    names, table = learn_languages(labelled.select(F.lower("text").alias("text"), "lang"))
    docs = docs.drop("lang_pred", "score", "languages")
    schema = T.StructType([*docs.schema, *T.StructType.fromDDL(
        "lang_pred string, score double, languages array<string>")])
    return docs.select("*", F.lower("text").alias("lowered"),
                       F.col("text").rlike(r"\p{L}").alias("has_letter")
                       ).mapInArrow(_predict(names, table), schema)


def held_out() -> F.col:
    """One document in five, by id, that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labels of four in five."""
    docs = read_table(spark, root, "documents")
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
