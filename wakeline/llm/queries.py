"""Queries that run the corpus operators on a dataset folder with production settings.

The folder must contain ``documents.parquet`` and ``pages.parquet``. Each query covers every input
row and replaces large outputs with digests so that runs are easy to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_replace, sha2, trim

from wakeline.llm import mixing, warc
from wakeline.llm.jaccard import near_duplicate_groups
from wakeline.llm.language import fit_language_model, with_language
from wakeline.llm.packing import pack
from wakeline.llm.personal_data import BASE_KINDS, with_personal_data
from wakeline.llm.quality import with_quality_metrics
from wakeline.llm.substrings import remove_duplicate_spans
from wakeline.llm.tables import WHITESPACE_PATTERN
from wakeline.llm.templates import extract_main_text
from wakeline.operators.distribution import broadcast_if_small
from wakeline.storage.workspace import new_temp_path

# Mixture weights, assigned cyclically to the sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/pages.parquet")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate spans of 20 or more words and return counts and a digest per document."""
    deduplicated_docs = remove_duplicate_spans(read_documents(spark, folder))
    normalised_text = trim(regexp_replace("text", f"{WHITESPACE_PATTERN}+", " "))
    return deduplicated_docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of at least 0.75 on 5-word shingles."""
    return near_duplicate_groups(read_documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, language profile distances and filter result."""
    return with_quality_metrics(read_documents(spark, folder)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "character_distance", "word_distance"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_pages(spark, folder)).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_template_subtrees",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into training sequences and return the position of each piece."""
    return summarize_packed_pieces(pack(read_documents(spark, folder))).drop("ids")


def summarize_packed_pieces(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with a CRC32 checksum of their token IDs."""
    return pieces.selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "tier", "step_id", "ids"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document for a mixture 1.5 times the corpus size."""
    sizes = mixing.document_sizes(read_documents(spark, folder))
    targets = mixing.source_targets(sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS))
    sampled_counts = (
        mixing.build_mixture(sizes, targets)
        .groupBy("doc_id")
        .agg(expr("sum(length) AS taken"))
    )
    target_lookup = broadcast_if_small(targets.withColumnRenamed("source", "targeted"))
    doc_stats = sizes.join(sampled_counts, "doc_id", "left").join(
        target_lookup, expr("source <=> targeted")
    )
    return doc_stats.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts by kind and its spans formatted as ``kind:start:end``."""

    def format_spans(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base_spans_sql = f"filter(spans, s -> s.kind IN {BASE_KINDS})"
    return with_personal_data(read_documents(spark, folder)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans(base_spans_sql)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC files in shared storage, read them back and return record metadata."""
    records = warc.build_page_records(read_pages(spark, folder))
    archives = warc.write_archives(records, new_temp_path(spark, "archives"))
    return warc.build_record_index(warc.read_archives(archives)).selectExpr(
        f"bigint(headers['{warc.PAGE_ID_FIELD}']) AS page_id",
        *("payload_bytes", "payload_digest", "headers['WARC-Type'] AS record_type"),
        f"bigint(original['{warc.PAGE_ID_FIELD}']) AS refers_to",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    is_held_out = expr("crc32(string(doc_id)) % 5 = 0")
    docs = read_documents(spark, folder).withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")
