"""Removal of word sequences that an earlier document has too.

A window of 13 words goes if the same words also start in a document with a
smaller id.  The search is level-wise: short grams are looked up first, and
only windows around grams that occur again are compared at twice that length,
then twice again, until the full length is reached or none is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.llm import repeats
from linefold.llm.arrays import RangeHash, Words, merge_intervals, slices, text_column
from linefold.sources.tables import read_table

#: Pieces compared at once (whole anchor groups).
GROUP_ROWS = 20_000


def _runs(length: int):
    gram = max(1, -(-length // 4))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_column(batch.column("text"))
            keys = batch.column("row_key").to_numpy()
            ranks = batch.column("rank").to_numpy()
            parts = []
            for a, b in slices(offsets):
                part = data[offsets[a]:offsets[b]]
                words = Words(part, offsets[a:b + 1] - offsets[a])
                hashes = RangeHash(words.hashes(part))
                doc = np.repeat(np.arange(a, b), np.diff(words.first))
                begin, count, anchor, whole, _ = repeats.runs(
                    hashes.windows(gram), hashes, words.first[1:][doc - a], gram, length)
                doc = doc[begin]
                parts.append((anchor, whole, ranks[doc], keys[doc],
                              repeats.to_place(begin - words.first[doc - a], count)))
            if not parts:
                continue
            rows = dict(zip(("anchor", "whole", "rank", "row_key", "place"),
                            map(np.concatenate, zip(*parts))))
            rows["copies"] = np.ones(len(rows["anchor"]), dtype=np.int32)
            rows, new = repeats.by_class(rows)
            known = rows["rank"] > rows["rank"][np.flatnonzero(new)][np.cumsum(new) - 1]
            yield pa.RecordBatch.from_pydict(repeats.spread_known(rows, known))

    return task


def _judge(rows: repeats.Columns, class_of: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Later copies of a run go; its first owner is compared if other runs have the anchor."""
    first = rows["rank"][np.flatnonzero(np.diff(class_of, prepend=-1))][class_of]
    later = (rows["rank"] > first) | (rows["copies"] == 0)
    return np.where(later, repeats.REMOVE, np.where(shared, repeats.COMPARE, -1))


def _pieces(length: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_column(batch.column("text"))
            wanted = batch.column("wanted")
            first = wanted.offsets.to_numpy()
            fields = wanted.flatten().flatten()
            place, anchor, state = (x.to_numpy() for x in fields[:3])
            first = first - first[0]
            for a, b in slices(offsets):
                part = data[offsets[a]:offsets[b]]
                words = Words(part, offsets[a:b + 1] - offsets[a])
                doc = np.repeat(np.arange(b - a), np.diff(first[a:b + 1]))
                mine = slice(first[a], first[b])
                start, count = repeats.from_place(place[mine])
                start = start + words.first[doc]
                begin, end = words.start[start], words.end[start + count + length - 2]
                text = part.tobytes()
                yield pa.RecordBatch.from_pydict({
                    "anchor": anchor[mine], "rank": batch.column("rank").to_numpy()[a + doc],
                    "row_key": batch.column("row_key").to_numpy()[a + doc],
                    "place": place[mine], "state": state[mine],
                    "piece": pa.array([text[i:j] for i, j in zip(begin.tolist(), end.tolist())],
                                      pa.binary())})

    return task


def later_windows(hashes: RangeHash, piece: np.ndarray, ends: np.ndarray, rank: np.ndarray,
                  length: int) -> np.ndarray:
    """Starts of windows that a piece of smaller rank has too, found level by level.

    ``piece`` numbers the piece of each word, ``ends`` has where it ends.
    """
    size = -(-length // 4)
    at = np.arange(len(piece))
    at = at[at + length <= ends]
    while len(at):
        window = hashes.ranges(at, at + size)
        order = np.lexsort((rank[piece[at]], window))
        window, at = window[order], at[order]
        owner = rank[piece[at]]
        new = np.append(True, window[1:] != window[:-1])
        heads = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        if size == length:
            return at[owner > owner[heads][group]]
        last = np.append(heads[1:], len(at)) - 1
        at = at[(owner[last] > owner[heads])[group]]  # known to more than one document
        size = min(2 * size, length)
    return at


def _compare(length: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in repeats.whole_groups(batches, GROUP_ROWS):
            data, offsets = text_column(table.column("piece").combine_chunks())
            words = Words(data, offsets)
            piece = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
            hits = later_windows(RangeHash(words.hashes(data)), piece, words.first[1:][piece],
                                 table.column("rank").to_numpy(), length)
            owner = piece[hits]
            start, _ = repeats.from_place(table.column("place").to_numpy()[owner])
            begin = start + hits - words.first[owner]
            yield repeats.as_places(table.column("row_key").to_numpy()[owner], begin)

    return task


def _without(length: int):
    """Texts without the words that ``places`` cover."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("places")
            data, offsets = text_column(batch.column("text"))
            for a, b in slices(offsets, 8 << 20):
                text = data[offsets[a]:offsets[b]].tobytes()
                at = (offsets[a:b + 1] - offsets[a]).tolist()
                n_words, n_removed, kept = [], [], []
                for i in range(a, b):
                    words = text[at[i - a]:at[i - a + 1]].split()
                    n_words.append(len(words))
                    if places[i].is_valid and len(places[i]):
                        start, count = repeats.from_place(places[i].values.to_numpy())
                        begin, end = merge_intervals(start, start + count + length - 1)
                        for x, y in zip(begin[::-1].tolist(), end[::-1].tolist()):
                            del words[x:y]
                    n_removed.append(n_words[-1] - len(words))
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(a, b - a), "n_words": n_words,
                    "n_removed": n_removed, "kept_text": pa.array(kept, pa.binary()).cast("string")})

    return task


def remove_known_phrases(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove words covered by a window that a document with a smaller doc_id has too.

    Returns doc_id, n_words, n_removed and kept_text (the kept words, joined by
    one space) for each row of ``docs``; other columns are ignored.  A null
    text has no words.  Rows that share a doc_id are one document's: they
    don't remove each other's words.  A row without doc_id comes after all
    others.  An empty table gives an empty result.
    """
    texts = repeats.with_row_keys(docs)
    places = repeats.find_repeats(texts, _runs(window_words), _judge, _pieces(window_words),
                                  _compare(window_words))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (repeats.by_row(texts).join(places, "row_key", "left")
            .select("doc_id", "text", "places")
            .mapInArrow(_without(window_words),
                        f"doc_id {id_type}, n_words long, n_removed long, kept_text string"))


def documents_without_known_phrases(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once phrases of earlier documents are gone."""
    found = remove_known_phrases(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed",
                        F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
