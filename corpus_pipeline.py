"""From raw documents to packed training sequences, one stored table per stage.

Each stage takes (spark, docs, sf_dir), where docs is the table its predecessor left,
and returns a table.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.decontamination import without_passages
from carestar.llm.lines import without_repeated_lines
from carestar.llm.near_duplicates import near_duplicate_components
from carestar.llm.packing import pack
from carestar.llm.quality import quality_scores
from carestar.llm.tables import sent_if_small
from carestar.session import stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = quality_scores(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where("quality_score >= 0.5").select(*docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that earlier ones hold; ``n_chars`` follows the text."""
    cut = without_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates (word runs of five, similarity of 0.8 or more).

    Rows are told apart by doc_id and text together, so different texts under one doc_id, or
    without any, are judged each by itself.  Rows equal in both count as one document.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = near_duplicate_components(keyed.select(F.col("_row").alias("doc_id"), "text"), shingle=5, percent=80)
    gone = stored(found.where("not kept").select(F.col("doc_id").alias("_row")).distinct(), "near-copies")
    return keyed.join(sent_if_small(gone), "_row", "left_anti").dropDuplicates(["_row"]).select(*docs.columns)


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every remaining document's text, packed into training sequences."""
    return pack(docs)


STAGES = [("quality classifier", good_quality), ("line dedup", new_lines), ("near-duplicates", one_of_each),
          ("benchmark decontamination", no_benchmark), ("best-fit packing", sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
