"""Text jobs over the ``text_lines`` topic: copy, case mapping, filters, tokens, counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import longer_than, split_like_java, tagged_line, word_tokens
from eventide.operators.usercode import process_records
from eventide.plans import feeds

MIN_LENGTH = 5
TAP_LABEL = "lines"
INGEST_TOPICS = ["t1", "t2"]


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text records once each: ``log_offset, msg_key, msg_value``."""
    return feeds.topic(spark, tables_dir, "text_lines", ["msg_key", "msg_value"])


def copy_text_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text topic verbatim, once per record."""
    return lines(spark, tables_dir).select("log_offset", "msg_key", "msg_value")


def upper_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line upper-cased with the full Unicode mapping ('ß' becomes 'SS')."""
    t = lines(spark, tables_dir).where(F.col("msg_value").isNotNull())
    return t.select("log_offset", "msg_key", F.upper("msg_value").alias("value_upper"))


def split_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per word token of each line, with its position; key and case kept."""
    t = lines(spark, tables_dir).where(F.col("msg_value").isNotNull())
    return t.select("log_offset", "msg_key", F.posexplode(word_tokens(F.col("msg_value"))).alias("token_pos", "word")).select(
        "log_offset", F.col("token_pos").cast("int"), "msg_key", "word"
    )


def word_counts(records: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased token; the empty token counts too."""
    words = records.where(F.col("msg_value").isNotNull()).select(F.explode(word_tokens(F.lower("msg_value"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of every word over all lines after lower-casing."""
    return word_counts(lines(spark, tables_dir))


def filter_long_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose value is longer than five UTF-16 code units."""
    t = lines(spark, tables_dir)
    return t.where(longer_than(F.col("msg_value"), MIN_LENGTH)).select("log_offset", "msg_key", "msg_value")


def forward_long_values(key, value):
    """User processor: forward the record when its value is longer than five UTF-16 units."""
    if value is not None and len(value.encode("utf-16-le")) // 2 > MIN_LENGTH:
        yield key, value


def filter_long_lines_user_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long-line filter run through a per-record user processor."""
    return process_records(lines(spark, tables_dir), forward_long_values)


def print_tagged_lines(spark: SparkSession, tables_dir: str, label: str = TAP_LABEL) -> DataFrame:
    """Each record rendered as ``[label]: key, value`` for a console tap."""
    t = lines(spark, tables_dir)
    return t.select("log_offset", tagged_line(label, F.col("msg_key"), F.col("msg_value")).alias("line"))


def keyed_fields(value: Column) -> Column:
    """Fields of a ``key:value`` line: split on every colon, trailing empty fields dropped."""
    return split_like_java(value, ":")


def ingest_keyed_lines(spark: SparkSession, tables_dir: str, topics: list[str] | None = None) -> DataFrame:
    """``key:value`` lines sent to every listed topic; text after a second colon is lost."""
    topics = topics or INGEST_TOPICS
    t = lines(spark, tables_dir).withColumn("_f", keyed_fields(F.col("msg_value")))
    ok = t.where(F.size("_f") >= 2)
    return ok.select(
        F.explode(F.array(*[F.lit(x) for x in topics])).alias("topic"),
        "log_offset",
        F.get("_f", 0).alias("out_key"),
        F.get("_f", 1).alias("out_value"),
    )


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines without a ``key:value`` pair, once each."""
    t = lines(spark, tables_dir).withColumn("_f", keyed_fields(F.col("msg_value")))
    return t.where(F.col("_f").isNull() | (F.size("_f") < 2)).select("log_offset", "msg_value")
