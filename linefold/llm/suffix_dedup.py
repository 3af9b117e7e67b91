"""Removal of long byte strings that occur more than once, by suffix sorting.

Every byte covered by a 200-byte string that also starts anywhere else goes,
each copy included.  Texts are brought together by anchors (see ``repeats``);
what shares an anchor without being equal is decided by a suffix array of the
pieces: only suffixes smaller than their successor are sorted directly, the
rest is induced by scanning the buckets in order, and neighbours whose common
prefix reaches the full length are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.llm import repeats
from linefold.llm.arrays import (BYTE_VALUES, RangeHash, merge_intervals, slices, text_column)
from linefold.sources.tables import read_table

#: Pieces sorted at once (whole anchor groups).
GROUP_ROWS = 4_000


def _runs(length: int):
    gram = max(1, length // 6)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_column(batch.column("text"))
            keys = batch.column("row_key").to_numpy()
            parts = []
            for a, b in slices(offsets):
                part, cuts = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                doc = np.repeat(np.arange(b - a), np.diff(cuts))
                hashes = RangeHash(BYTE_VALUES[part])
                begin, count, anchor, whole, again = repeats.runs(
                    hashes.windows(gram), hashes, cuts[1:][doc], gram, length)
                doc = doc[begin]
                parts.append((anchor, whole, keys[a:b][doc],
                              repeats.to_place(begin - cuts[doc], count),
                              np.where(again, -1, 1).astype(np.int32)))
            if not parts:
                continue
            rows = dict(zip(("anchor", "whole", "row_key", "place", "copies"),
                            map(np.concatenate, zip(*parts))))
            rows["rank"] = np.zeros(len(rows["anchor"]), dtype=np.int64)
            rows, new = repeats.by_class(rows)
            heads = np.flatnonzero(new)
            size = np.diff(np.append(heads, len(new)))
            rows["copies"][heads] = np.where(size > 1, size, rows["copies"][heads])
            yield pa.RecordBatch.from_pydict(repeats.spread_known(rows, ~new))

    return task


def _judge(rows: repeats.Columns, class_of: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Runs with copies go; the others are compared if their anchor occurs again."""
    copies = rows["copies"]
    repeated = (np.bincount(class_of, weights=np.abs(copies))[class_of] > 1) | (copies == 0)
    first = np.diff(class_of, prepend=-1) > 0
    return np.where(repeated, np.where(first & shared & (copies != 0), repeats.PARTNER,
                                       repeats.REMOVE),
                    np.where(shared | (copies < 0), repeats.COMPARE, -1))


def _pieces(length: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_column(batch.column("text"))
            wanted = batch.column("wanted")
            first = wanted.offsets.to_numpy()
            first = first - first[0]
            place, anchor, state = (x.to_numpy() for x in wanted.flatten().flatten()[:3])
            for a, b in slices(offsets):
                doc = np.repeat(np.arange(a, b), np.diff(first[a:b + 1]))
                mine = slice(first[a], first[b])
                start, count = repeats.from_place(place[mine])
                begin = start + offsets[doc] - offsets[a]
                end = begin + count + length - 1
                text = data[offsets[a]:offsets[b]].tobytes()
                yield pa.RecordBatch.from_pydict({
                    "anchor": anchor[mine], "rank": np.zeros(len(doc), dtype=np.int64),
                    "row_key": batch.column("row_key").to_numpy()[doc],
                    "place": place[mine], "state": state[mine],
                    "piece": pa.array([text[i:j] for i, j in zip(begin.tolist(), end.tolist())],
                                      pa.binary())})

    return task


def sort_suffixes(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Suffixes of the pieces in the order of their first ``length`` bytes.

    Suffixes that share these bytes come next to each other, in any order.
    ``offsets`` bounds the pieces.  The last ``length - 1`` suffixes of a
    piece are too short to matter and may be missing or misplaced.
    """
    n = len(data)
    if not n:
        return np.zeros(0, dtype=np.int64)
    last = np.zeros(n, dtype=bool)
    last[offsets[1:][np.diff(offsets) > 0] - 1] = True
    # A suffix compares with its successor as the first two unequal neighbours do.
    differs = last.copy()
    differs[:-1] |= data[:-1] != data[1:]
    decider = np.where(differs, np.arange(n), n)
    decider = np.minimum.accumulate(decider[::-1])[::-1]
    larger = np.zeros(n, dtype=bool)
    larger[:-1] = data[:-1] > data[1:]
    larger = larger[decider] & ~last[decider]
    # What matters: full windows, and what follows them up to a directly sorted suffix.
    starts = np.zeros(n + 1, dtype=np.int64)
    long = np.diff(offsets) >= length
    begin, end = offsets[:-1][long], offsets[1:][long] - length + 1
    seeds = np.append(np.flatnonzero(~larger), n)
    end = seeds[np.searchsorted(seeds, end - 1)] + 1
    np.add.at(starts, begin, 1)
    np.add.at(starts, np.minimum(end, n), -1)
    used = np.cumsum(starts[:-1]) > 0
    direct = np.flatnonzero(used & ~larger)
    direct = direct[np.argsort(data[direct], kind="stable")]
    bounds = np.searchsorted(data[direct], np.arange(257))
    padded = np.append(data, np.zeros(length, dtype=np.uint8))
    windows = np.lib.stride_tricks.sliding_window_view(padded, length)
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []

    def induce(found: np.ndarray, byte: int) -> np.ndarray:
        """File the larger predecessors; return those of the same bucket."""
        before = found[found > 0] - 1
        before = before[larger[before] & used[before] & ~last[before]]
        first = data[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first, prepend=-1, append=256))
        same = before[:0]
        for i, j in zip(cuts[:-1], cuts[1:]):
            if first[i] == byte:
                same = before[i:j]
            else:
                induced[first[i]].append(before[i:j])
        return same

    for byte in range(256):
        wave = np.concatenate(induced[byte]) if induced[byte] else direct[:0]
        while len(wave):
            out.append(wave)
            wave = induce(wave, byte)
        bucket = direct[bounds[byte]:bounds[byte + 1]]
        if len(bucket):
            keys = np.ascontiguousarray(windows[bucket]).view(f"S{length}").ravel()
            bucket = bucket[np.argsort(keys)]
            out.append(bucket)
            induce(bucket, byte)
    return np.concatenate(out) if out else direct


def common_prefixes(data: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, up to ``limit``."""
    padded = np.append(data, np.zeros(limit + 8, dtype=np.uint8))
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    shared = np.full(len(a), limit)
    left = np.arange(len(a))
    for done in range(0, limit, 8):
        same = eight[a[left] + done] == eight[b[left] + done]
        equal = same.all(axis=1)
        shared[left[~equal]] = np.minimum(limit, done + np.argmin(same[~equal], axis=1))
        left = left[equal]
    return shared


def repeated_starts(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Where strings of ``length`` bytes start that start elsewhere in the pieces too."""
    order = sort_suffixes(data, offsets, length)
    room = offsets[np.searchsorted(offsets, order, side="right")] - order
    order = order[room >= length]
    if len(order) < 2:
        return order[:0]
    equal = common_prefixes(data, order[:-1], order[1:], length) >= length
    return order[np.append(equal, False) | np.append(False, equal)]


def _compare(length: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in repeats.whole_groups(batches, GROUP_ROWS):
            data, offsets = text_column(table.column("piece").combine_chunks())
            hits = repeated_starts(data, offsets, length)
            owner = np.searchsorted(offsets, hits, side="right") - 1
            open_ = table.column("state").to_numpy()[owner] == repeats.COMPARE
            hits, owner = hits[open_], owner[open_]
            start, _ = repeats.from_place(table.column("place").to_numpy()[owner])
            yield repeats.as_places(table.column("row_key").to_numpy()[owner],
                                    start + hits - offsets[owner])

    return task


def _without(length: int):
    """Texts without the bytes that ``places`` cover."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("places")
            data, offsets = text_column(batch.column("text"))
            for a, b in slices(offsets, 8 << 20):
                text = data[offsets[a]:offsets[b]].tobytes()
                at = (offsets[a:b + 1] - offsets[a]).tolist()
                kept, removed, spans = [], [], []
                for i in range(a, b):
                    left, right = at[i - a:i - a + 2]
                    rest = text[left:right]
                    if places[i].is_valid and len(places[i]):
                        start, count = repeats.from_place(places[i].values.to_numpy())
                        begin, end = merge_intervals(start, start + count + length - 1)
                        spans.append(len(begin))
                        edges = [0, *np.stack((begin, end), 1).ravel().tolist(), right - left]
                        rest = b"".join(rest[x:y] for x, y in zip(edges[::2], edges[1::2]))
                    else:
                        spans.append(0)
                    removed.append(right - left - len(rest))
                    kept.append(rest)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(a, b - a),
                    "n_bytes": np.diff(offsets[a:b + 1]), "n_removed": removed,
                    "n_spans": spans, "kept": pa.array(kept, pa.binary())})

    return task


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Texts are UTF-8 bytes and strings never cross documents; all copies go,
    the first one too.  Returns doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept, the remaining bytes, for each row of ``docs``;
    other columns are ignored.  A cut may split a character, so ``kept`` is
    binary.  A null text is empty; rows that occur twice are copies of each
    other; an empty table gives an empty result.
    """
    texts = repeats.with_row_keys(docs)
    places = repeats.find_repeats(texts, _runs(length), _judge, _pieces(length), _compare(length))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (repeats.by_row(texts).join(places, "row_key", "left")
            .select("doc_id", "text", "places")
            .mapInArrow(_without(length), f"doc_id {id_type}, n_bytes long, n_removed long, "
                                          "n_spans long, kept binary"))


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once long repeated strings are gone."""
    found = remove_repeated_strings(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))
