"""Exact search for repeated windows of a fixed length, without sorting every window.

A window (``length`` neighbouring symbols: bytes or words) is filed under its
anchor, the least hash among the shorter grams inside it.  Equal windows have
equal anchors, so they meet.  Neighbouring windows mostly share an anchor and
travel as one run, which makes a few rows for every hundred symbols of text.

1. ``runs`` turns texts into runs.  Equal runs of one batch become one row.
2. ``sort_out`` reads the runs ordered by anchor.  An anchor seen once is
   done.  Runs equal as a whole are decided at once.  Only runs that share an
   anchor and differ somewhere (the rim of a copied passage, an edited word)
   need a closer look.
3. ``pieces`` cuts the text of those out of the documents, and the operator
   compares them window by window, all pieces of an anchor in one task.
   What an anchor brings there is one short piece for each distinct
   surrounding, never the documents themselves.

A row's ``copies`` says what it stands for: 0 for a run already known to
repeat, else how many equal runs it replaces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefold.llm.arrays import RangeHash, sliding_min

RUNS = "anchor long, whole long, rank long, row_key long, place long, copies int"
FOUND = "row_key long, place long, anchor long, rank long, state int"
PIECES = "anchor long, rank long, row_key long, place long, state int, piece binary"
#: What ``sort_out`` says of a run: remove it, compare it, or remove it and
#: compare others with it.
REMOVE, COMPARE, PARTNER = 0, 1, 2

#: Orders documents by id; one without an id comes last.
RANK = "coalesce(doc_id, 9223372036854775807) AS rank"

Columns = dict[str, np.ndarray]


def to_place(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    return (start.astype(np.int64) << 32) | count


def from_place(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return place >> 32, place & 0xFFFFFFFF


def runs(grams: np.ndarray, symbols: RangeHash, ends: np.ndarray, gram: int,
         length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows that share an anchor.

    ``ends`` has, for each symbol, where its text ends.  Returned for each
    run: first window, number of windows, anchor, hash of the whole run and
    whether its anchor occurs again inside it (so that it may repeat itself).
    """
    n = len(ends) - length + 1
    if n <= 0:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none, none.astype(bool)
    span = length - gram + 1
    least = sliding_min(grams, span)
    inside = np.arange(length, length + n) <= ends[:n]
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    begin = np.flatnonzero(new)
    cuts = np.append(np.flatnonzero(new | ~inside), n)
    end = cuts[np.searchsorted(cuts, begin, side="right")]
    entered = np.cumsum(grams[span - 1:span - 1 + n] == least)
    again = entered[end - 1] > entered[begin]
    return (begin, end - begin, least[begin].view(np.int64),
            symbols.ranges(begin, end - 1 + length).view(np.int64), again)


def by_class(rows: Columns) -> tuple[Columns, np.ndarray]:
    """Rows ordered by anchor, whole and rank, and where each class begins."""
    order = np.lexsort((rows["rank"], rows["whole"], rows["anchor"]))
    rows = {k: v[order] for k, v in rows.items()}
    return rows, _heads(rows)


def _heads(rows: Columns) -> np.ndarray:
    new = np.ones(len(rows["anchor"]), dtype=bool)
    new[1:] = ((rows["anchor"][1:] != rows["anchor"][:-1])
               | (rows["whole"][1:] != rows["whole"][:-1]))
    return new


def spread_known(rows: Columns, known: np.ndarray) -> Columns:
    """Mark rows as known to repeat, and deal them out by text instead of by anchor."""
    anchor = np.where(known, rows["row_key"] ^ rows["place"], rows["anchor"])
    copies = np.where(known, 0, rows["copies"]).astype(np.int32)
    return {"anchor": anchor, "whole": rows["whole"], "rank": rows["rank"],
            "row_key": rows["row_key"], "place": rows["place"], "copies": copies}


def sort_out(judge: Callable[[Columns, np.ndarray, np.ndarray], np.ndarray]) -> Callable:
    """The task function for runs that arrive ordered by anchor, whole and rank.

    ``judge(rows, class_of, shared)`` returns each row's state, or -1 for
    nothing to do; ``shared`` tells whether the anchor has other classes too.
    Rows stream through: only the last class is held until its end is seen.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Columns | None = None
        before = None  # anchor of the last class that was let go
        for batch in _and_none(batches):
            if batch is not None:
                rows = {n: batch.column(n).to_numpy(zero_copy_only=False)
                        for n in batch.schema.names}
                if held is not None:
                    rows = {k: np.concatenate((held[k], v)) for k, v in rows.items()}
            elif held is None:
                return
            else:
                rows = held
            heads = np.flatnonzero(_heads(rows))
            if not len(heads):
                continue
            cut = len(rows["anchor"]) if batch is None else heads[-1]
            after = None if batch is None else rows["anchor"][cut]
            held = {k: v[cut:] for k, v in rows.items()}
            rows = {k: v[:cut] for k, v in rows.items()}
            if not cut:
                continue
            anchor = rows["anchor"]
            new = _heads(rows)
            group = np.cumsum(np.append(True, anchor[1:] != anchor[:-1])) - 1
            classes = np.bincount(group[new])
            classes[0] += before is not None and before == anchor[0]
            classes[-1] += after is not None and after == anchor[-1]
            before = anchor[-1]
            state = judge(rows, np.cumsum(new) - 1, classes[group] > 1)
            keep = state >= 0
            yield pa.RecordBatch.from_pydict(
                {k: rows[k][keep] for k in ("row_key", "place", "anchor", "rank")}
                | {"state": state[keep].astype(np.int32)})

    return task


def _and_none(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def find_repeats(texts: DataFrame, find_runs: Callable, judge: Callable, cut_pieces: Callable,
                 compare: Callable) -> DataFrame:
    """Places (start and number of windows) of repeated windows, as lists by row_key.

    ``texts`` is what ``with_row_keys`` returns.  The rows that ``sort_out``
    finds are used twice, so they're stored in the shared folder in between.
    """
    from linefold.session import scratch_path

    spark = texts.sparkSession
    found = (texts.selectExpr("row_key", RANK, "text").mapInArrow(find_runs, RUNS).repartition("anchor")
             .sortWithinPartitions("anchor", "whole", "rank")
             .mapInArrow(sort_out(judge), FOUND))
    path = scratch_path(spark, "repeats")
    found.write.parquet(path)
    found = spark.read.schema(FOUND).parquet(path)
    unclear = (found.where(F.col("state") != REMOVE).groupBy("row_key")
               .agg(F.collect_list(F.struct("place", "anchor", "state")).alias("wanted")))
    compared = (by_row(texts).join(unclear, "row_key")
                .selectExpr("row_key", RANK, "text", "wanted")
                .mapInArrow(cut_pieces, PIECES)
                .repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(compare, "row_key long, place long"))
    return (found.where(F.col("state") != COMPARE).select("row_key", "place")
            .unionByName(compared).groupBy("row_key")
            .agg(F.collect_list("place").alias("places")))


def by_row(texts: DataFrame) -> DataFrame:
    """Texts dealt out by row_key: steps that join them share this one exchange."""
    return texts.repartition("row_key")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """doc_id, text, and row_key, which equal rows share."""
    return docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")


def whole_groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Tables of about ``size`` rows or more that never split an anchor."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < size:
            continue
        table = pa.Table.from_batches(held)
        anchors = table.column("anchor").to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1]))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
            rows = table.num_rows - cut
    if rows:
        yield pa.Table.from_batches(held)


def as_places(keys: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Single window starts, joined into runs of neighbours."""
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (starts[1:] > starts[:-1] + 1)
    heads = np.flatnonzero(new)
    last = starts[np.append(heads[1:], len(starts)) - 1] if len(heads) else starts
    return pa.RecordBatch.from_pydict({
        "row_key": keys[heads], "place": to_place(starts[heads],
                                                          last - starts[heads] + 1)})
