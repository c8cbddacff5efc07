"""The operators applied to whole tables, each with a compact result per row.

Every function takes a Spark session and the folder of the tables and returns a
lazy DataFrame.  Texts, spans and ids are reduced to counts and digests; use the
operators themselves for the full output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespan.llm import (alignment, chunk_reuse, collocations, html_text, jaccard, licenses, near_vectors,
                          nearest, packing, quality, token_counts, token_files, toxicity)
from carespan.llm.encoder import tokenizer_path
from carespan.session import scratch_dir

TOKEN_LIMIT = 1024


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{table}.parquet")


def token_file_digests(spark: SparkSession, location: str) -> DataFrame:
    """Write the ids of all documents to token files and read them back."""
    path = scratch_dir(spark, "token-files")
    token_files.write_token_files(read(spark, location, "documents"), path, tokenizer_path())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def license_scan(spark: SparkSession, location: str) -> DataFrame:
    """Licence labels of every document and the places of the counted phrases."""
    found = licenses.scan_licenses(read(spark, location, "documents"))
    labels = F.array_union("phrase_labels", F.transform("detections", lambda d: d["label"]))
    places = F.transform("phrases", lambda p: p["first"])
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort("phrase_labels"), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        licenses.license_score(F.col("detections"), F.col("phrases")).alias("score"))


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    packed = packing.pack_documents(read(spark, location, "documents"), tokenizer_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_copies(spark: SparkSession, location: str) -> DataFrame:
    """The group of near copies of every document."""
    return jaccard.similar_documents(read(spark, location, "documents"))


def token_totals(spark: SparkSession, location: str) -> DataFrame:
    """Exact token count of every document, and whether it exceeds one window."""
    counted = token_counts.count_tokens(read(spark, location, "documents"), tokenizer_path())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of the fit."""
    docs, labels = read(spark, location, "documents"), read(spark, location, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    weights = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def encoding_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    coded = chunk_reuse.encode_and_decode(read(spark, location, "documents"), tokenizer_path())
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(read(spark, location, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Line-based quality verdict on every document."""
    return quality.judge_documents(read(spark, location, "documents")).drop("cleaned")


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return nearest.best_matches(read(spark, location, "embeddings"), F.col("vec_id") % 50 == 0)


def vector_copies(spark: SparkSession, location: str) -> DataFrame:
    """Links and group of near copies of every vector among those of its label."""
    return near_vectors.near_vector_groups(read(spark, location, "embeddings"))


def phrase_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The firmest phrases of every language of the documents."""
    return collocations.find_collocations(read(spark, location, "documents"))


def tokenizer_alignment(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how usual their links are."""
    aligned = alignment.align_tokens(read(spark, location, "documents"))
    digests = aligned.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(""))
    links = F.aggregate("times", F.lit(0).cast("bigint"), lambda total, times: total + times)
    ranked = alignment.rank_links(digests.withColumn("n_links", links).drop("groups"))
    return ranked.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
