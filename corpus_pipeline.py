"""From raw documents to packed training sequences.

Every stage takes the documents that the one before kept and is written to the
shared checkpoint folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespan.llm import jaccard, packing, quality, toxicity
from carespan.llm.encoder import tokenizer_path
from carespan.llm.scratch import written


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove bad lines, and documents that fail the rules or lose too many lines."""
    keyed = docs.withColumn("doc_id", F.struct(*docs.columns))
    judged = quality.judge_documents(keyed).where("kept")
    changed = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("bigint")}
    return judged.select(*[changed.get(c, F.col("doc_id")[c]).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the model fitted to the labels calls toxic."""
    weights = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    keyed = docs.withColumn("doc_id", F.struct(*docs.columns))
    kept = toxicity.score_toxicity(keyed, weights).where(F.col("score") < toxicity.THRESHOLD)
    return kept.select("doc_id.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest id.

    Rows count one by one, also those that share an id; rows without id come last.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document")),
                   "numbered-documents")
    groups = jaccard.similar_documents(rows.select(F.col("row").alias("doc_id"), "document.text"))
    place = F.struct(F.col("document.doc_id").isNull(), "document.doc_id", "row")
    first = (groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", place.alias("place")), "row")
             .groupBy("component_id").agg(F.min("place")["row"].alias("row")))
    return rows.join(first, "row", "left_semi").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences; one row per piece of a document."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_good_text),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
