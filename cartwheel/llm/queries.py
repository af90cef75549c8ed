"""Run the operators with production settings on a directory of ``<table>.parquet`` files.

Full texts and token lists in the results are reported as SHA-256 digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import (
    byte_bpe,
    line_dedup,
    quality_rules,
    secret_scan,
    sharding,
    url_filter,
)
from cartwheel.llm.collocations import collocations, frequent_phrases, top_collocations
from cartwheel.llm.corpus import read_table, extract_words
from cartwheel.llm.decontamination import PhraseIndex
from cartwheel.llm.jaccard_join import JaccardJoin
from cartwheel.llm.substring_dedup import remove_repeated_passages
from cartwheel.llm.suffix_dedup import remove_repeated_bytes
from cartwheel.llm.toxicity import fit_toxicity

SHARDS = 16
FOLDS = 5
PHRASES_PER_LANGUAGE = 2_000

# Site allowlist and blocklist entries, as (host, path, verdict).
SITES = (
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", "doc_id", "text")


def _sha256(value: Column) -> Column:
    return F.sha2(F.coalesce(value.cast("binary"), F.lit(b"")), 256)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, quality probability and keep/drop decision."""
    return quality_rules.assess_quality(
        _read_documents(spark, data_dir), keep_text=False
    ).drop("votes")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    documents = _read_documents(spark, data_dir).withColumn("text_crc32", checksum)
    return sharding.assign_shards(documents, SHARDS, keep_text=False).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return byte_bpe.round_trip(
        _read_documents(spark, data_dir), byte_bpe.load_ranks()
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return JaccardJoin().components(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document as 50-word passages seen in an earlier document."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(F.array_join(extract_words(F.col("text")), " ")).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed per document as 400-byte substrings that occur more than once.

    A passage of over 50 words can be shorter than 400 bytes and be retained. ``n_copied_words``
    therefore also counts the words in passages of over 50 words that appear in an earlier
    document, as far as 200-byte matches can detect them.
    """
    word_counts = F.filter(F.col("copied_spans.words"), lambda n_words: n_words > 50)
    return remove_repeated_bytes(
        _read_documents(spark, data_dir), report_length=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        _sha256(F.col("kept_bytes")).alias("kept_sha256"),
        F.aggregate(word_counts, F.lit(0).cast("long"), lambda a, b: a + b).alias(
            "n_copied_words"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one id in five from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )
    documents = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic").filter(~held_out)
    return (
        fit_toxicity(documents, labels)
        .score(documents, restored=False)
        .select(
            "doc_id",
            held_out.alias("held_out"),
            "score",
            (F.col("score") >= 0.5).cast("int").alias("predicted"),
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark phrases and flag contamination."""
    benchmark = read_table(spark, data_dir, "benchmark", "item_id", "text")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return (
        PhraseIndex(_read_documents(spark, data_dir))
        .contamination(benchmark)
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("item_ids").cast("long").alias("n_items"),
            _sha256(item_ids_csv).alias("items_sha256"),
            "contaminated",
        )
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines from each document, except for coincidental duplicates."""
    return line_dedup.remove_repeated_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "removed_lines", "text"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the default patterns."""
    site_structs = [F.struct(*map(F.lit, site)) for site in SITES]
    sites = (
        spark.range(1)
        .select(F.inline(F.array(*site_structs)))
        .toDF("host", "path", "verdict")
    )
    rules = url_filter.compile_site_rules(sites).union(url_filter.default_rules(spark))
    pages = read_table(spark, data_dir, "pages", "page_id", "url")
    return url_filter.filter_urls(pages, rules).drop("url")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the three generic kinds."""
    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return secret_scan.find_secrets(
        _read_documents(spark, data_dir), keep_text=False
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        _sha256(format_spans(filter_by_kind(*generic_kinds))).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language (2-4 words, at least 30 occurrences)."""
    phrases = frequent_phrases(read_table(spark, data_dir, "documents", "lang", "text"))
    top_phrases = top_collocations(collocations(phrases), PHRASES_PER_LANGUAGE)
    return top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
