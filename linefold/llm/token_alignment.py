"""How two tokenizers cut the same texts.

Texts are brought together by their full content, so each distinct text is
tokenized and aligned once.  Where a token of either tokenizer ends at the same
byte, the two are linked.  The count of a linked pair of ids runs over the whole
corpus, repeated texts included.

Of two linked tokens the shorter is the end of the longer one.  So there are at
most as many different pairs as the two vocabularies have token ends, whatever
the size of the corpus, and the table of pair counts can be sent to every task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.llm import tokens
from linefold.llm.arrays import slices, text_column
from linefold.session import scratch_path
from linefold.sources.tables import read_table

#: A text is common if it makes up this share of all rows: there are 1,000 such texts at most.
COMMON_SHARE = 0.001
#: Links counted together in a task.
LINKS_AT_ONCE = 1 << 21


class PieceVocabulary:
    """A sentencepiece model and the bytes that each of its ids stands for."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        pieces = map(self.processor.id_to_piece, range(size))
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i)
                      else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


class ByteVocabulary:
    """A byte-level tokenizer that reads special strings in a text as plain text."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        self.fast = tokens.encoder(content).fast
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.bytes = [bytes(map(tokens.BYTES.__getitem__, token)) for token in map(
            self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.tokenizer.encode(x, add_special_tokens=False).ids
                if len(x) >= 10_000 and tokens.LONG_SPACE.search(x)
                else self.fast.encode_ordinary(x) for x in texts]


class Aligner:
    """Groups of tokens between the bytes where tokens of both kinds end."""

    def __init__(self, a: ByteVocabulary, b: PieceVocabulary):
        self.a, self.b = a, b
        self.lengths = [np.array(list(map(len, x.bytes)), np.int64) for x in (a, b)]
        #: Each id as written inside a side of a group, then as written at that side's end.
        self.written = [f"{i}{mark}".encode() for x, end in ((a, "|"), (b, ";"))
                        for mark in (",", end) for i in range(len(x.bytes))]

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, str]:
        """The links of a text (a's id times the size of b's vocabulary, plus b's), and its groups' hash."""
        ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, (a, b))]
        _, in_a, in_b = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        n_a, n_b = len(self.a.bytes), len(self.b.bytes)
        marks = a.copy(), b + 2 * n_a
        marks[0][in_a] += n_a
        marks[1][in_b] += n_b
        # A token comes after all tokens of earlier groups, and b's after a's of its own group.
        group_a = np.searchsorted(in_a, np.arange(len(a)))
        group_b = np.searchsorted(in_b, np.arange(len(b)))
        merged = np.empty(len(a) + len(b), np.int64)
        merged[np.arange(len(a)) + np.append(0, in_b + 1)[group_a]] = marks[0]
        merged[np.arange(len(b)) + (in_a + 1)[group_b]] = marks[1]
        text = b"".join(map(self.written.__getitem__, merged.tolist()))[:-1]
        return a[in_a] * n_b + b[in_b], hashlib.sha256(text).hexdigest()

    def texts(self, texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, str]]:
        """Per text: how many tokens of either kind, its links, its groups' hash."""
        spaced = [" " + x for x in texts]
        for text, a, b in zip(spaced, self.a.encode(spaced), self.b.encode(texts)):
            want = text.encode()
            if text == " " or any(b"".join(map(x.bytes.__getitem__, ids)) != want
                                  for x, ids in ((self.a, a), (self.b, b))):
                yield 0, 0, np.zeros(0, np.int64), ""
            else:
                yield len(a), len(b), *self.align(np.array(a), np.array(b))


_ALIGNERS: dict[int, Aligner] = {}


def aligner(content: str, model: bytes) -> Aligner:
    """The worker's aligner for two tokenizer files."""
    key = hash((content, model))
    if key not in _ALIGNERS:
        _ALIGNERS[key] = Aligner(ByteVocabulary(content), PieceVocabulary(model))
    return _ALIGNERS[key]


def _align(content: str, model: bytes):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(content, model)
        for batch in batches:
            _, offsets = text_column(batch.column("text"))
            for at, end in slices(offsets):
                part = batch.slice(at, end - at)
                n_a, n_b, links, digests = zip(*both.texts(tokens.texts_of(part.column("text"))))
                yield pa.RecordBatch.from_pydict({
                    "text_key": part.column("text_key"), "copies": part.column("copies"),
                    "n_a": n_a, "n_b": n_b, "groups_sha256": digests,
                    "links": pa.array([x.astype(np.uint32).tobytes() for x in links],
                                      pa.binary())})

    return task


def _links(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All links of a column of texts, and where each text's begin and end."""
    data, offsets = text_column(column)
    return (np.frombuffer(data[offsets[0]:offsets[-1]].tobytes(), np.uint32),
            (offsets - offsets[0]) // 4)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the links of a task's texts, each as often as its text occurs."""
    pairs, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def add(more: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(more := np.concatenate([pairs, more]), kind="stable")
        more, weights = more[order], np.concatenate([counts, weights])[order]
        starts = np.flatnonzero(np.append(True, more[1:] != more[:-1])[:len(more)])
        return more[starts], np.add.reduceat(weights, starts) if len(starts) else weights

    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        found, offsets = _links(batch.column("links"))
        waiting.append((found, np.repeat(batch.column("copies").to_numpy(), np.diff(offsets))))
        if sum(len(x) for x, _ in waiting) > LINKS_AT_ONCE:
            pairs, counts = add(*map(np.concatenate, zip(*waiting)))
            waiting = []
    if waiting:
        pairs, counts = add(*map(np.concatenate, zip(*waiting)))
    yield pa.RecordBatch.from_pydict({"pair": pairs.astype(np.int64), "n": counts})


def _measure(table):
    """Look up the counts of every text's links."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = table.value
        for batch in batches:
            found, offsets = _links(batch.column("links"))
            at = np.searchsorted(pairs, found)
            add_up = lambda x: np.diff(np.append(0, np.cumsum(x))[offsets])
            yield pa.RecordBatch.from_pydict({
                **{x: batch.column(x) for x in ("text_key", "n_a", "n_b")},
                "n_links": np.diff(offsets), "n_best": add_up(best[at].astype(np.int64)),
                "count_sum": add_up(counts[at]), "groups_sha256": batch.column("groups_sha256")})

    return task


def align_tokens(docs: DataFrame, byte_file: str | None = None,
                 piece_file: str | None = None) -> DataFrame:
    """Align a byte-level (a) and a sentencepiece tokenizer (b) on every text of ``docs``.

    Returns doc_id, n_a and n_b (tokens), n_groups (runs of tokens between
    shared ends), n_links (pairs of tokens that end together), n_best (links
    whose pair is its b id's most frequent one, ties included), count_sum (pair
    counts added up over the links) and groups_sha256 (of the ids of all groups).

    Null and empty texts, and texts that a tokenizer doesn't give back byte by
    byte, have no tokens: all zero, and an empty hash.  Repeated rows each have
    their row, and count in the pairs.  Other columns are ignored.  The files
    default to byte_bpe_50k.json and piece_bpe_32k.model in TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    content = tokens.tokenizer_json(byte_file)
    with open(piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
              "rb") as file:
        model = file.read()
    n_b = len(PieceVocabulary(model).bytes)
    if len(ByteVocabulary(content).bytes) * n_b > 1 << 32:
        raise ValueError("the vocabularies have too many pairs for 32-bit numbers")

    key = F.unhex(F.sha2("text", 256)).alias("text_key")
    path = scratch_path(spark, "aligned-texts")
    (docs.where(F.length("text") > 0).groupBy("text").agg(F.count("*").alias("copies"))
     .select(key, "copies", "text").mapInArrow(
         _align(content, model), "text_key binary, copies long, n_a long, n_b long, "
                                 "groups_sha256 string, links binary").write.parquet(path))
    aligned = spark.read.parquet(path)

    counted = (aligned.select("copies", "links").mapInArrow(_count_pairs, "pair long, n long")
               .groupBy("pair").agg(F.sum("n").alias("n")).toPandas().sort_values("pair"))
    pairs, counts = counted["pair"].to_numpy(np.int64), counted["n"].to_numpy(np.int64)
    highest = np.zeros(n_b, np.int64)
    np.maximum.at(highest, pairs % n_b, counts)
    table = spark.sparkContext.broadcast(
        (pairs.astype(np.uint32), counts, counts == highest[pairs % n_b]))
    columns = ["n_a", "n_b", "n_links", "n_best", "count_sum", "groups_sha256"]

    def measured(texts: DataFrame, name: str) -> DataFrame:
        return texts.drop("copies").mapInArrow(
            _measure(table), "text_key binary, n_a long, n_b long, n_links long, n_best long, "
                             "count_sum long, groups_sha256 string").select(
            F.col("text_key").alias(f"{name}_key"), F.struct(*columns).alias(name))

    # Rows of common texts meet a table of at most 1,000 rows where they are; the others are dealt out.
    least = docs.count() * COMMON_SHARE
    common = measured(aligned.where(F.col("copies") > least), "common")
    rare = measured(aligned.where(F.col("copies") <= least), "rare")
    met = docs.select("doc_id", key).join(
        F.broadcast(common), F.col("text_key") == F.col("common_key"), "left")
    rare_key = F.when(F.col("common_key").isNull(), F.col("text_key"))
    found = met.join(rare, rare_key == F.col("rare_key"), "left").select(
        "doc_id", F.coalesce("common", "rare").alias("of"))
    number = lambda x: F.coalesce(F.col(f"of.{x}"), F.lit(0)).alias(x)
    return found.select(
        "doc_id", number("n_a"), number("n_b"), F.coalesce("of.n_links", F.lit(0)).alias("n_groups"),
        number("n_links"), number("n_best"), number("count_sum"),
        F.coalesce("of.groups_sha256", F.lit("")).alias("groups_sha256"))


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents under the two tokenizers."""
    return align_tokens(read_table(spark, root, "documents", "doc_id", "text"))
