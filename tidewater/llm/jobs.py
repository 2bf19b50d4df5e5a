"""The corpus operators applied to whole tables: ``documents`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    alignment,
    collocations,
    fingerprints,
    language_model,
    minhash,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeats,
    secrets,
    token_counts,
    warc,
)
from tidewater.llm.storage import stored
from tidewater.llm.tokens import vocabulary
from tidewater.session import table_path

CONTEXT_TOKENS = 2048


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return quality.judge(_documents(spark, tables_dir)).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "lost_chars")


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context."""
    return (token_counts.count_tokens(_documents(spark, tables_dir), vocabulary())
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts of the general kinds, a hash of their spans, and all spans."""
    found = secrets.find_secrets(_documents(spark, tables_dir))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.BASE_KINDS],
        F.sha2(written(of(*secrets.BASE_KINDS)), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"))


def fingerprint_resistance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, and how like it those of an edited copy and of the next document are."""
    return fingerprints.edit_resistance(_documents(spark, tables_dir))


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and describe each page's record.

    A revisit's payload is that of the response it refers to."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    records = stored(warc.read_archives(warc.write_archives(pages))
                     .withColumn("payload_bytes", F.length("payload").cast("long")).drop("payload"))
    responses = (records.where("record_type = 'response'").groupBy(F.col("record_id").alias("response_id"))
                 .agg(F.max("payload_bytes").alias("response_bytes")))

    def page(name):
        return F.nullif(F.regexp_extract(name, r"^<urn:page:(-?\d*):", 1), F.lit("")).cast("long")

    return (records.join(responses, F.col("refers_to") == F.col("response_id"), "left")
            .select(page("record_id").alias("page_id"),
                    F.coalesce("payload_bytes", "response_bytes").alias("payload_bytes"),
                    F.col("digest").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target."""
    docs = mixing.sized(_documents(spark, tables_dir)).select("doc_id", "source", "size")
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target",
                                   (F.col("copies") * F.col("size")).alias("taken"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return packing.pack_documents(_documents(spark, tables_dir), vocabulary()).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by 90 per cent of their three-word shingles."""
    return near_duplicates.near_duplicate_groups(_documents(spark, tables_dir), size=3, percent=90)


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without its 200-byte passages that occur elsewhere too."""
    found = repeats.remove_repeats(_documents(spark, tables_dir))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document; one document in seven is held out of training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return (language_model.score_texts(_documents(spark, tables_dir), ~held_out)
            .select("doc_id", (~F.col("in_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                    "base_score", "score"))


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common their links are."""
    return alignment.score_links(_documents(spark, tables_dir), alignment.tokenizer_files()).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together most beyond chance."""
    return collocations.collocations(_documents(spark, tables_dir))


def sketched_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by 80 per cent of their two-word shingles, and the one that stays of each."""
    return minhash.duplicate_groups(_documents(spark, tables_dir), size=2, percent=80)
