"""Packing of tokenized documents into training windows of several lengths.

Whole windows are cut off long documents first.  What remains of each document
goes to the shortest tier (1,024, 512, 256 or 128 tokens) that holds it.  Tiers
are packed from the longest to the shortest: a window opens with the longest
rest of its tier, gaps are filled with the longest fitting rests of shorter
tiers, and the last gap is closed by cutting one.  Windows of one length are
then grouped into steps with the same number of tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from linefold.llm import tokens
from linefold.llm.arrays import slices, text_column
from linefold.sources.tables import read_table

TIERS = (1024, 512, 256, 128)
#: Tokens in a group of windows that are trained in one step.
STEP_TOKENS = 1 << 16
#: Bytes of text packed together.
BLOCK_BYTES = 8 << 20
END_OF_TEXT = b"\0\0\0\0"

Piece = tuple[int, int, int]  # document, start, length


class Rests:
    """Pieces by length; finds the longest one up to a given length at once."""

    def __init__(self, longest: int):
        self.by_length: list[list[Piece]] = [[] for _ in range(longest + 1)]
        self.lengths = 0  # has the n-th bit if there is a piece of length n

    def add(self, piece: Piece) -> None:
        self.by_length[piece[2]].append(piece)
        self.lengths |= 1 << piece[2]

    def take(self, most: int) -> Piece | None:
        length = (self.lengths & ((2 << most) - 1)).bit_length() - 1
        if length < 1:
            return None
        found = self.by_length[length].pop()
        if not self.by_length[length]:
            self.lengths ^= 1 << length
        return found


def fill_windows(rests: Rests, tiers: tuple[int, ...] = TIERS) -> Iterator[tuple[int, list[Piece]]]:
    """Full windows made of the rests, longest tier first.

    What doesn't fill the shortest window is left in ``rests``.
    """
    for tier, shorter in zip(tiers, (*tiers[1:], 0)):
        while rests.lengths >> (shorter + 1) or not shorter and rests.lengths:
            window, gap = [], tier
            while gap:
                piece = rests.take(gap)
                if piece is None:
                    piece = rests.take(len(rests.by_length) - 1)
                    if piece is None:
                        break
                    doc, start, length = piece
                    rests.add((doc, start + gap, length - gap))
                    piece = doc, start, gap
                window.append(piece)
                gap -= piece[2]
            if gap:  # nothing is left but this; a shorter window may still hold a part of it
                for piece in window:
                    rests.add(piece)
                break
            yield tier, window


def _pack(content: str, tiers: tuple[int, ...], keep_ids: bool):
    longest = tiers[0]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(content)
        task_id = TaskContext.get().partitionId() << 40
        windows = dict.fromkeys((*tiers, 0), 0)
        n_windows = 0
        waiting: dict[int, tuple[object, bytes]] = {}  # documents with rests: id and token ids
        rests, n_docs = Rests(longest), 0
        out: list[tuple] = []

        def place(tier: int, window: list[Piece]) -> None:
            nonlocal n_windows
            at, step = 0, windows[tier] // max(1, STEP_TOKENS // (tier or longest))
            for doc, start, length in window:
                doc_id, ids = waiting[doc]
                out.append((doc_id, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]),
                            len(ids) // 4, task_id + n_windows, at, tier or longest,
                            task_id + (step << 10) + tier // tiers[-1],
                            *([np.frombuffer(ids, np.int32, length, 4 * start)] if keep_ids else ())))
                at += length
            windows[tier] += 1
            n_windows += 1

        def written() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[]] * len(names)
            out.clear()
            return pa.RecordBatch.from_pydict(dict(zip(names, columns)), schema=schema)

        schema = None
        for batch in batches:
            if schema is None:
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         "offset", "window", "step_group"]
                names += ["ids"] if keep_ids else []
                types = {"doc_id": batch.schema.field("doc_id").type, "ids": pa.list_(pa.int32())}
                schema = pa.schema([(n, types.get(n, pa.int64())) for n in names])
            _, offsets = text_column(batch.column("text"))
            doc_ids = batch.column("doc_id").to_pylist()
            for a, b in slices(offsets, BLOCK_BYTES):
                texts = tokens.texts_of(batch.column("text").slice(a, b - a))
                for doc_id, text in zip(doc_ids[a:b], texts):
                    ids = encoder.ids(text) + END_OF_TEXT
                    size = len(ids) // 4
                    waiting[n_docs] = doc_id, ids
                    whole = size - size % longest
                    for start in range(0, whole, longest):
                        place(longest, [(n_docs, start, longest)])
                    if size > whole:
                        rests.add((n_docs, whole, size - whole))
                    n_docs += 1
                for tier, window in fill_windows(rests, tiers):
                    place(tier, window)
                left = {piece[0] for same in rests.by_length for piece in same}
                waiting = {k: v for k, v in waiting.items() if k in left}
                yield written()
        if schema is not None and rests.lengths:  # the task's only window with padding
            last = []
            while (piece := rests.take(longest)) is not None:
                last.append(piece)
            place(0, last)
            yield written()

    return task


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None,
                   tiers: tuple[int, ...] = TIERS, keep_ids: bool = False) -> DataFrame:
    """Pack all documents into windows of the given lengths (powers of two, longest first).

    A document is its token ids and an end token 0; a null or empty text is
    the end token alone.  Returns one row per piece: doc_id, start and length
    in the document, ids_crc32, doc_tokens, sequence_id and offset in that
    sequence, window (its length) and step_group; ``keep_ids`` adds ids, the
    piece's token ids.  Each token lies in exactly one piece, and repeated rows
    are packed each.  Every task packs what it reads, so nothing is shuffled,
    and leaves at most one window that isn't full.  Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _pack(tokens.tokenizer_json(tokenizer_file), tiers, keep_ids),
        f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long, window long, step_group long" + ", ids array<int>" * keep_ids)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in training windows of at most 1,024 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
