"""Social-history answers kept current from the social table read as a stream.

A patient's answer to a question is the greatest of all usable ones in one fixed
order: latest encounter date, higher encounter id, lower display index, text
before status, then the text itself.  So each batch needs to keep only its own
greatest answer per encounter and question, and the greatest of these is the
answer, whatever the order in which rows arrive.

Encounters are looked up when the table is read.  An answer may so arrive before
its encounter, and those of an encounter that is deleted later no longer count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from carespan.operators.filters import live
from carespan.operators.ranking import best_per_group
from carespan.plans.social import STATUS_ANSWER, TEXT_ANSWER, name_answers
from carespan.session import scratch_dir
from carespan.sources.tables import Tables
from carespan.streaming.partials import read_partials, source_path, start_partials_stream

KEYS = ["encounterId", "itemId"]
SCHEMA = StructType([
    StructField("encounterId", LongType()), StructField("itemId", LongType()), StructField("displayIndex", IntegerType()),
    StructField("isText", BooleanType()), StructField("socialValue", StringType())])


def usable_answers(social: DataFrame) -> DataFrame:
    """Non-blank text and status answers."""
    value = F.trim("value")
    return social.where(F.col("propID").isin(TEXT_ANSWER, STATUS_ANSWER) & (value != "")).select(
        F.col("encounterID").alias("encounterId"), F.col("itemID").alias("itemId"), "displayIndex",
        (F.col("propID") == TEXT_ANSWER).alias("isText"), value.alias("socialValue"))


def greatest_answers(answers: DataFrame, keys: list[str], latest: list[str]) -> DataFrame:
    """The answer that counts per ``keys``, from the rows with the greatest ``latest``.

    Texts are compared case-blind, and of those equal so the smallest original
    is shown; it is chosen first, as no single maximum expresses both.
    """
    others = [c for c in answers.columns if c != "socialValue"]
    shown = answers.groupBy(*others, F.lower("socialValue").alias("folded")).agg(F.min("socialValue").alias("socialValue"))
    order = [*map(F.col, latest), -F.col("displayIndex").cast("long"), F.col("isText"), F.col("folded")]
    return best_per_group(shown, keys, order, [c for c in answers.columns if c not in keys])


def start_social_history_stream(spark: SparkSession, social_path: str, table: str, checkpoint: str,
                                files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``social_path`` to ``table``; see ``partials``."""
    return start_partials_stream(spark, "social", social_path, table, checkpoint, SCHEMA,
                                 lambda batch: greatest_answers(usable_answers(batch), KEYS, []),
                                 files_per_trigger, available_now)


def read_social_history_table(spark: SparkSession, table: str, enc: DataFrame, itemdict: DataFrame) -> DataFrame:
    """The social history over all batches so far and the live encounters of
    ``enc``, named and in display order."""
    owners = live(enc, "deleteFlag").select(
        F.col("encounterID").alias("encounterId"), F.col("patientID").alias("patientId"), "date")
    # The best of each encounter first, so that its batches need no join each.
    answers = greatest_answers(read_partials(spark, table, SCHEMA, KEYS), KEYS, []).join(owners, "encounterId")
    return name_answers(greatest_answers(answers, ["patientId", "itemId"], ["date", "encounterId"]), itemdict)


def social_history_stream(spark: SparkSession, location: str) -> DataFrame:
    """Run the stream over ``<location>/social.parquet`` until every file is
    read, in a fresh folder under the shared checkpoint location, and return
    the result table."""
    t = Tables(spark, location)
    root = scratch_dir(spark, "social-history-stream")
    query = start_social_history_stream(spark, source_path(location, "social"), f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return read_social_history_table(spark, f"{root}/table", t.enc, t.itemdict)
