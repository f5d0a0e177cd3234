"""Makes training sequences from raw documents.

Each stage gets the documents that the stage before it kept, as Parquet, and its
decisions take effect: toxic documents go, repeated lines go, one document of each
group of near duplicates stays, documents that hold benchmark items go, and what is
left is packed into sequences.

Stages judge rows, not ids: rows that repeat an id, or have none, are documents of their
own.  Documents without text pass every stage but the last, where they have no words to
pack.  Further columns are kept as they are, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm import decontamination, line_dedup, ngram_join, packing, toxicity
from retail_lake.llm.groups import fixed
from retail_lake.llm.text import words


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold.

    Those without text stay.  Equal texts share one fate.
    """
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = toxicity.with_toxicity(docs, model, score_col=SCORE)
    return scored.where(F.col(SCORE) < toxicity.THRESHOLD).drop(SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without their repeated lines; those of which nothing else is left go.

    A line stays in the document with the smallest id.  Documents that had no words before stay.
    """
    left = line_dedup.remove_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & (F.size(words(F.col("text"))) == 0)
    return (
        left.where(~emptied)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*docs.columns)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Of rows that repeat both id and text one stays.  Documents without words have no duplicates.
    """
    found = ngram_join.near_duplicate_groups(docs).where("n_links > 0")
    fates = fixed(
        found.groupBy(F.col("doc_id").alias("__id"), F.col("text_id").alias("__text"))
        .agg(F.bool_or("first").alias("__first"), F.count(F.lit(1)).alias("__n"))
        .where("not __first or __n > 1"),
        "duplicates",
    )
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.upper(F.md5("text")) == F.col("__text"))
    left = docs.join(fates, same, "left_anti")
    repeated = fates.where("__first")
    if not repeated.isEmpty():
        left = left.union(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
    return left


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; those without text hold none."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return (
        decontamination.with_contamination(docs, items)
        .where(F.size("leaked_items") == 0)
        .drop("leaked_items", "leaked_share")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document, or piece of one, in the training sequences."""
    return packing.pack(docs)


SCORE = "__toxicity"

STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = fixed(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
