"""Conversations as training windows of a bounded number of tokens.

A window is made of whole turns.  Prefix sums of the turns' tokens say where
windows begin and end.  Every window opens with the conversation's system turn
and a little of what came before; both are repeated and carry no loss, so each
assistant text is learned exactly once.

A conversation may be of any length.  Its turns are sorted over all tasks, and
then cut by their token positions into stretches of ``STRETCH`` windows, which
are formatted apart from each other.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linefold.llm import tokens
from linefold.session import scratch_path

BEGIN, END = "<s>", "</s>"
#: Windows formatted together.
STRETCH = 64
#: Where a text would read like a control string: its first character, backslashes, the rest.
CONTROL = r"([<\[])(\\*)(?=/?s>|/?INST\]|\|endoftext\|>)"
ESCAPE, UNESCAPE = re.compile(CONTROL), re.compile(CONTROL.replace(r"(\\*)", r"\\(\\*)"))


class Turn(NamedTuple):
    """A formatted turn: tokens before it and in it, and whether it is new in this stretch."""

    start: int
    n_tokens: int
    text: str
    new: bool


def escape(text: str) -> str:
    """Put one more backslash into everything that reads like a control string."""
    return ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


def format_turn(role: str | None, text: str | None) -> str:
    """``<s>role``, a line feed, the text and ``</s>``."""
    name = (role or "").replace("%", "%25").replace("\n", "%0A")
    return f"{BEGIN}{escape(name)}\n{escape(text or '')}{END}"


def read_turns(window: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted window, as they were."""
    found = []
    for turn in window[len(BEGIN):-len(END)].split(END + BEGIN) if window else []:
        role, _, text = turn.partition("\n")
        found.append((unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text)))
    return found


def windows_of(turns: list[Turn], budget: int, history: int) -> Iterator[tuple]:
    """Windows of a stretch of turns: first token, repeated turns, tokens, text, loss spans."""
    system = turns[0] if turns[0].start == 0 and turns[0].text.startswith("<s>system\n") else None
    rest = turns[1:] if system else turns
    sums = [0]
    for turn in rest:
        sums.append(sums[-1] + turn.n_tokens)
    at = next((i for i, turn in enumerate(rest) if turn.new), len(rest))
    room = budget - (system.n_tokens if system else 0)
    opening = system is not None and system.new
    while at < len(rest) or opening:
        following = rest[at].n_tokens if at < len(rest) else 0
        back = bisect_left(sums, sums[at] - max(0, min(history, room - following)), 0, at)
        end = min(max(at + 1, bisect_right(sums, sums[back] + room) - 1), len(rest))
        parts = ([system] if system else []) + rest[back:end]
        repeated = at - back + (system is not None and not opening)
        spans, position = [], 0
        for i, turn in enumerate(parts):
            if i >= repeated and turn.text.startswith("<s>assistant\n"):
                spans.append({"start": position + len("<s>assistant\n"),
                              "end": position + len(turn.text) - len(END)})
            position += len(turn.text)
        yield (parts[repeated].start, repeated, sum(x.n_tokens for x in parts),
               "".join(x.text for x in parts), spans)
        at, opening = end, False


def _measured(content: str):
    """Format sorted turns, and count their conversation's tokens before them in this task."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = tokens.encoder(content), TaskContext.get().partitionId()
        latest, total = None, 0
        for batch in batches:
            ids = batch.column("conv_id").to_pylist()
            texts = list(map(format_turn, batch.column("role").to_pylist(),
                             batch.column("text").to_pylist()))
            sizes, before = [len(encoder.ids(x)) // 4 for x in texts], []
            for conv_id, size in zip(ids, sizes):
                if conv_id != latest:
                    latest, total = conv_id, 0
                before.append(total)
                total += size
            yield pa.RecordBatch.from_pydict({
                "conv_id": batch.column("conv_id"), "part": pa.array([part] * len(ids), pa.int32()),
                "before": pa.array(before, pa.int64()), "n_tokens": pa.array(sizes, pa.int64()),
                "text": pa.array(texts, pa.string())})

    return task


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _windows(budget: int, history: int, schema: pa.Schema):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        size = 0

        def written() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out), schema.types)], schema=schema)

        for (conv_id, _), rows in groupby(_rows(batches), key=itemgetter(0, 1)):
            for window in windows_of([Turn(*row[2:]) for row in rows], budget, history):
                out.append((conv_id, *window))
                size += len(window[3])
                if size > 4 << 20:
                    yield written()
                    out, size = [], 0
        if out:
            yield written()

    return task


def format_conversations(turns: DataFrame, budget: int = 1024, history: int = 256,
                         tokenizer_file: str | None = None) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) as windows of ``budget`` tokens.

    Returns per window: conv_id; first_token, the conversation's tokens before
    the window's first new turn, which orders its windows; n_repeated, the
    turns at its beginning that an earlier window has too (the system turn and
    up to ``history`` tokens); n_tokens; text; and loss, the character spans of
    its new assistant texts.  A turn is never cut: one that is too long for the
    budget gets a window of its own without history.

    Turns are taken in the order of turn; ties are ordered by role and then by
    a hash of the text, and nulls come first.  Every row is a turn, repeated
    rows too.  A null text is empty, a null role has no name, and rows without
    conv_id form one conversation.  Other columns are ignored.
    """
    spark = turns.sparkSession
    id_type = turns.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "turn", "role", "mark", "row"]
    path = scratch_path(spark, "turns")
    (turns.select("conv_id", "turn", "role", "text", F.xxhash64("text").alias("mark"),
                  F.monotonically_increasing_id().alias("row"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .select("conv_id", "role", "text")
     .mapInArrow(_measured(tokens.tokenizer_json(tokenizer_file)),
                 f"conv_id {id_type}, part int, before long, n_tokens long, text string")
     .write.parquet(path))
    measured = spark.read.parquet(path)

    # Only a task's first conversation can have begun in an earlier task, so this table
    # has at most one row for each task.
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = (measured.groupBy("conv_id", "part").agg(F.sum("n_tokens").alias("n"))
               .select(F.col("conv_id").alias("id"), F.col("part").alias("in_part"),
                       F.sum("n").over(earlier).alias("carried")).where("carried > 0"))
    length = STRETCH * budget
    placed = (measured.join(F.broadcast(carried), F.col("conv_id").eqNullSafe(F.col("id"))
                            & (F.col("part") == F.col("in_part")), "left")
              .withColumn("start", F.col("before") + F.coalesce("carried", F.lit(0)))
              .withColumn("stretch", F.floor(F.col("start") / length)))
    row = ["conv_id", "stretch", "start", "n_tokens", "text", "new"]
    new = placed.withColumn("new", F.lit(True)).select(*row)
    # What a stretch repeats of the one before it, and the system turn for all later ones.
    again = placed.withColumn("stretch", F.col("stretch") + 1).withColumn("new", F.lit(False))
    recent = again.where((F.col("start") > 0)
                         & (F.col("start") >= F.col("stretch") * length - history)).select(*row)
    last = (placed.where("stretch > 0").groupBy(F.col("conv_id").alias("id"))
            .agg(F.max("stretch").alias("last")))
    system = (again.where((F.col("start") == 0) & F.col("text").startswith("<s>system\n"))
              .drop("id").join(last, F.col("conv_id").eqNullSafe(F.col("id")))
              .withColumn("stretch", F.explode(F.sequence(F.lit(1).cast("long"), "last")))
              .select(*row))
    schema = pa.schema([
        ("conv_id", _arrow_type(turns, "conv_id")), ("first_token", pa.int64()),
        ("n_repeated", pa.int64()), ("n_tokens", pa.int64()), ("text", pa.string()),
        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
    return (new.unionByName(recent).unionByName(system)
            .repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "start")
            .mapInArrow(_windows(budget, history, schema),
                        f"conv_id {id_type}, first_token long, n_repeated long, n_tokens long, "
                        "text string, loss array<struct<start:int,end:int>>"))


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.schema[column].dataType)


class _Reader:
    """Digests of one conversation, fed window by window."""

    def __init__(self, conv_id: object):
        self.conv_id, self.n_turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, n_repeated: int, text: str, loss: list[dict]) -> None:
        for role, said in read_turns(text)[n_repeated:]:
            self.turns.update(f"{role}\n{said}\n".encode())
            self.n_turns += 1
        for span in loss:
            learned = unescape(text[span["start"]:span["end"]])
            self.loss.update(learned.encode())
            self.loss_chars += len(learned)
        self.chars += len(text)

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars,
                self.loss.hexdigest(), self.chars)


def _read(names: list[str], id_type: pa.DataType):
    types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            out = []
            for conv_id, n_repeated, text, loss in _rows([batch]):
                if reader is None or reader.conv_id != conv_id:
                    out += [reader.row()] if reader else []
                    reader = _Reader(conv_id)
                reader.add(n_repeated, text, loss)
            yield _table(out)
        if reader:
            yield _table([reader.row()])

    def _table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names)

    return task


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: one row of counts and checksums per conversation.

    turns_sha256 covers role, line feed, text and line feed of every turn;
    loss_sha256 all text under the loss mask.  Windows of a conversation are
    read one after the other, so only one is in memory.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    id_type = windows.schema["conv_id"].dataType.simpleString()
    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "first_token")
            .select("conv_id", "n_repeated", "text", "loss")
            .mapInArrow(_read(names, _arrow_type(windows, "conv_id")),
                        f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, "
                        "loss_sha256 string, formatted_chars long"))
