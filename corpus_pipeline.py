"""From raw documents to packed training windows, in five stages.

Each stage takes what the one before kept, and writes Parquet that the next
one reads.  All but the last return the columns of ``documents``; columns
beyond these are left out.  A document without text has no language and goes
first.  Repeated rows share their fate.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.llm import decontamination, language_mixture, line_chunks, near_dedup, packing
from linefold.session import scratch_path
from linefold.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Least share of a document's words that its main language must have.
MIN_LANGUAGE_SHARE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable main language.

    Languages are learned from the labels in the column lang; without any
    label there is nothing to go by, and all documents stay.
    """
    if docs.where((F.col("lang").isNotNull()) & F.col("text").rlike(r"\p{L}")).isEmpty():
        return docs.select(*COLUMNS)
    found = language_mixture.identify_languages(docs, docs)
    return found.where((F.col("lang_pred") != language_mixture.UNKNOWN)
                       & (F.col("score") >= MIN_LANGUAGE_SHARE)).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut groups of lines that an earlier document has; drop documents left without text."""
    found = line_chunks.remove_repeated_chunks(docs)
    changed = F.col("n_removed_lines") > 0
    return (found.where(~changed | (F.length(F.trim("text")) > 0))
            .withColumn("n_chars", F.when(changed, F.char_length("text").cast("long"))
                        .otherwise(F.col("n_chars"))).select(*COLUMNS))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 percent of its shingles."""
    dropped = near_dedup.near_duplicates(docs, percent=80).where("NOT kept").select("doc_id")
    return docs.join(dropped.distinct(), "doc_id", "left_anti").select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where("NOT contaminated").select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training windows, with their token ids."""
    return packing.pack_documents(docs, keep_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents of ``sf_dir``; return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
