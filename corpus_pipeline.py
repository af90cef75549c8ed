"""Corpus pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage consumes the previous stage's output. All but the last preserve the input columns, so a
stage can be run, inspected or skipped independently. The first stage drops null and empty texts;
later stages defer to their operators for these and for null or duplicate ids. Every stage processes
texts without truncation, returns empty output for empty input, and avoids name collisions between
input and intermediate columns.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import byte_bpe
from cartwheel.llm.corpus import WORD, read_table, stored, unwrap_source, wrap_source
from cartwheel.llm.decontamination import drop_contaminated
from cartwheel.llm.jaccard_join import JaccardJoin
from cartwheel.llm.line_dedup import remove_repeated_lines
from cartwheel.llm.quality_rules import assess_quality

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, packing the other columns into a struct to avoid name collisions."""
    extra_columns = F.col("source").withField("text", F.lit("")).alias("others")
    return wrap_source(docs).select("source.doc_id", "source.text", extra_columns)


def _unpack_extra_columns(df: DataFrame) -> DataFrame:
    return unwrap_source(
        df.withColumnRenamed("others", "source"), {"text": F.col("text")}
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Long texts are evaluated in full, duplicate rows get the same result, and columns are unchanged.
    """
    return _unpack_extra_columns(
        assess_quality(_pack_extra_columns(docs)).filter("kept")
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents that lose all their words.

    Null and empty texts are kept, and long texts are processed in full. If present, ``n_chars`` is
    updated to the new text length; all other columns are unchanged.
    """
    deduplicated = remove_repeated_lines(_pack_extra_columns(docs))
    result = _unpack_extra_columns(
        deduplicated.filter((F.col("n_removed") == 0) | F.col("text").rlike(WORD))
    )
    if "n_chars" not in result.columns:
        return result
    return result.withColumn(
        "n_chars", F.length("text").cast(result.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 75%.
    Duplicate rows are reduced to one, but texts without words are all kept. Columns are unchanged.
    """
    return JaccardJoin().first_of_each_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which benchmark n-grams cover at least 5% of the words.

    Each row is evaluated on its full text, and rows without words are kept. Columns are unchanged.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark", "item_id", "text")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and whether decoding restores its text.

    Produces one row per input row, with no tokens for null or empty text. Other columns are dropped.
    """
    texts = docs.select(
        "doc_id", "text", F.md5(F.coalesce("text", F.lit(""))).alias("digest")
    )
    return byte_bpe.round_trip(texts, byte_bpe.load_ranks()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        (F.md5("decoded") == F.col("digest")).alias("round_trip"),
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result in shared storage."""
    docs = read_table(spark, sf_dir, "documents", "*")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
