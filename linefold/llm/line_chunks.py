"""Removal of line groups that an earlier document has too.

Lines are hashed, and a rolling hash over two neighbours says where a chunk
ends, four lines on average.  As only neighbours decide, equal passages are cut
alike wherever they stand.  A chunk of several lines that occurs again is
removed after its first occurrence, once its bytes have been compared.

A repeated passage seldom begins and ends with a chunk.  So every two
neighbouring lines outside repeated chunks are looked up as well, which finds a
passage's first and last lines, and passages shorter than a chunk.  Blank lines
are passed over when neighbours are sought, and go with the lines around them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.llm.rows import join_by_use, row_key
from linefold.session import scratch_path
from linefold.sources.tables import read_table

#: Average number of lines in a chunk.
CHUNK_LINES = 4
#: Occurrences of a passage whose bytes are compared in one task.
COMPARED_AT_ONCE = 20_000
#: Whether a line has more than blanks.
FILLED = "trim(LEADING ' \t\r' FROM {}) <> ''"


def line_chunks(docs: DataFrame) -> DataFrame:
    """Chunks of neighbouring lines: row_key, rank, start and end (from 1), n_lines, hash, pairs.

    pairs has start, end and hash of every two neighbours of which the first is
    in the chunk.  rank puts documents in order.
    """
    # Without filters on the lists: they'd be pushed to the scan and split a text once for each line.
    lines = docs.select(row_key(), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("rank"),
                        F.split("text", "\n").alias("lines"))
    filled = (lines.withColumn("filled", F.expr(
        f"filter(sequence(1, size(lines)), i -> {FILLED.format('lines[i - 1]')})"))
        .select("row_key", "rank", "filled", F.expr("transform(filled, i -> xxhash64(lines[i - 1]))")
                .alias("hashes")))
    rolled = filled.withColumn("pairs", F.expr("""transform(slice(filled, 1, greatest(size(filled) - 1, 0)),
        (line, i) -> named_struct('start', line, 'end', filled[i + 1], 'hash', xxhash64(hashes[i], hashes[i + 1])))"""))
    cut = rolled.withColumn("cuts", F.expr(f"""concat(array(0), filter(transform(pairs,
        (x, i) -> IF(pmod(x.hash, {CHUNK_LINES}) = 0, i + 1, 0)), i -> i > 0), array(size(filled)))"""))
    chunks = F.expr("""CASE WHEN size(filled) >= 2 THEN transform(sequence(1, size(cuts) - 1), k -> named_struct(
        'start', filled[cuts[k - 1]], 'end', filled[cuts[k] - 1], 'n_lines', cuts[k] - cuts[k - 1],
        'hash', xxhash64(slice(hashes, cuts[k - 1] + 1, cuts[k] - cuts[k - 1])),
        'pairs', slice(pairs, cuts[k - 1] + 1, cuts[k] - cuts[k - 1]))) END""")
    return cut.select("row_key", "rank", F.inline_outer(chunks)).where("start IS NOT NULL")


def _repeated(places: DataFrame, n_places: int) -> DataFrame:
    """``places`` whose hash occurs more than once, with ``n``, how often, and ``first``, where."""
    place = F.struct("rank", "row_key", "start", "end")
    firsts = places.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return join_by_use(places, firsts, "hash", n_places)


def _with_bytes(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Later occurrences (row_key, start, end) whose filled lines equal those of the first one."""
    spark = docs.sparkSession
    columns = ["row_key", "start", "end", "hash", "n"]
    wanted = places.select(*columns, F.lit(True).alias("later")).union(
        places.select("first.row_key", "first.start", "first.end", "hash", "n", F.lit(False)).distinct())
    wanted = wanted.groupBy("row_key").agg(F.collect_list(F.struct(*columns[1:], "later")).alias("wanted"))
    # The list of one list of lines has the text split once, not for each passage.
    passage = F.expr(f"""flatten(transform(array(split(text, '\n')), lines -> transform(wanted, x -> named_struct(
        'start', x.start, 'end', x.end, 'hash', x.hash, 'n', x.n, 'later', x.later, 'passage', array_join(
            filter(slice(lines, x.start, x.end - x.start + 1), y -> {FILLED.format('y')}), '\n')))))""")
    path = scratch_path(spark, "repeated-passages")
    (docs.select(row_key(), "text").join(wanted, "row_key")
     .select("row_key", F.inline_outer(passage)).write.parquet(path))
    passages = spark.read.parquet(path)
    # Occurrences of a common passage are dealt out, and its first one goes to each part.
    parts = F.floor(F.col("n") / COMPARED_AT_ONCE)
    later = passages.where("later").withColumn("part", F.pmod(F.xxhash64("row_key", "start"), parts + 1))
    first = (passages.where("NOT later").withColumn("part", F.explode(F.sequence(F.lit(0), parts)))
             .select("hash", "part", F.col("passage").alias("source")))
    same = "array_contains(array(passage), source)"  # no equation: passages are no keys to sort by
    return later.join(first, ["hash", "part"]).where(same).select("row_key", "start", "end")


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Documents without groups of two or more lines that occur earlier in the corpus.

    Keeps every row and column of ``docs``; text has the remaining lines, and
    n_lines and n_removed_lines are added (and replaced, if there).  Earlier
    means a smaller doc_id, then a place further up.  Rows equal in doc_id and
    text are one document given twice and stay alike.  A null text stays null
    and has no lines; a text left without lines is empty.
    """
    docs = docs.drop("n_lines", "n_removed_lines")
    spark = docs.sparkSession
    path = scratch_path(spark, "line-chunks")
    line_chunks(docs).write.parquet(path)
    chunks = spark.read.parquet(path)
    place = F.struct("rank", "row_key", "start", "end")
    n_chunks = chunks.count()
    again = (_repeated(chunks.where("n_lines > 1").drop("pairs"), n_chunks).where(place > F.col("first"))
             .select("row_key", "start", "end", "hash", "n", "first"))

    # Neighbours within a chunk that goes have an earlier occurrence in its first copy.
    gone = again.select("row_key", F.col("start").alias("chunk_start"), F.lit(True).alias("gone")).distinct()
    pairs = (chunks.select("row_key", "rank", F.col("start").alias("chunk_start"),
                           F.col("end").alias("chunk_end"), "pairs")
             .join(gone, ["row_key", "chunk_start"], "left")
             .select("row_key", "rank", F.inline(F.expr(
                 "filter(pairs, x -> gone IS NULL OR x.end > chunk_end)"))))
    path = scratch_path(spark, "line-pairs")
    pairs.write.parquet(path)
    pairs = spark.read.parquet(path)
    overlaps = (F.col("row_key") == F.col("first.row_key")) & (F.col("start") <= F.col("first.end"))
    rims = (_repeated(pairs, pairs.count()).where((place > F.col("first")) & ~overlaps)
            .select("row_key", "start", "end", "hash", "n", "first"))
    removed = (_with_bytes(docs, again.union(rims)).groupBy("row_key").agg(
        F.array_distinct(F.flatten(F.collect_set(F.expr("sequence(start, end)")))).alias("removed")))
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(row_key(), "text",
                       F.struct(*others).alias("rest"))
    left = F.expr("array_except(sequence(1, size(lines)), removed)")
    out = (rows.join(removed, "row_key", "left")
           .withColumn("lines", F.split("text", "\n"))
           .withColumn("left", F.when(F.col("removed").isNotNull(), left)))
    text = F.when(F.col("left").isNull(), F.col("text")).otherwise(
        F.expr("array_join(transform(left, i -> lines[i - 1]), '\n')"))
    n_lines = F.coalesce(F.size("lines"), F.lit(0)).cast("long")
    n_lines = F.when(F.col("text").isNull(), F.lit(0).cast("long")).otherwise(n_lines)
    return out.select(
        *[F.col("rest").getField(c).alias(c) if c != "text" else text.alias(c) for c in docs.columns],
        n_lines.alias("n_lines"),
        F.when(F.col("left").isNull(), F.lit(0)).otherwise(n_lines - F.size("left"))
        .cast("long").alias("n_removed_lines"))


def documents_without_repeated_chunks(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the line groups that earlier ones have."""
    found = remove_repeated_chunks(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_lines", "n_removed_lines", "text")
