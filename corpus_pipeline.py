"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return only the columns of the documents table. Each result is materialized to shared
storage before the next stage reads it, so losing an executor never recomputes a whole stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, length, when

from wakeline.llm import mixing
from wakeline.llm.jaccard import drop_near_duplicates
from wakeline.llm.language import LETTER_PATTERN, fit_language_model, with_language
from wakeline.llm.packing import pack
from wakeline.llm.personal_data import redact
from wakeline.llm.queries import SOURCE_WEIGHTS, summarize_packed_pieces, read_documents
from wakeline.llm.tables import deduplicate_by_id
from wakeline.storage.workspace import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, and fill in missing labels.

    The model is trained on the existing labels in ``docs``. Texts that are null, empty or contain
    no letters are dropped. If no document has a label, that is the only filter applied.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.select(*COLUMNS).filter(col("text").rlike(LETTER_PATTERN))
    predictions = with_language(docs.select(*COLUMNS), model)
    # Filter via explode so that Spark does not evaluate the model a second time for the predicate.
    label = when(
        col("score") >= MIN_LANGUAGE_SCORE, array(coalesce("lang", "lang_pred"))
    )
    return predictions.select(
        "doc_id", "text", explode(label).alias("lang"), "source", "n_chars"
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Texts without words are never treated as duplicates. Rows with a null id are dropped, and only
    one row is kept per id.
    """
    return _with_char_count(
        drop_near_duplicates(
            deduplicate_by_id(docs, "doc_id", "text", "lang", "source")
        )
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. All rows are kept, and texts without PII are unchanged."""
    return _with_char_count(redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight.

    A document appears under its original id once per time it is sampled, at most twice. Documents
    at the boundary of a sampled block are truncated, and those without words are never sampled.
    """
    sizes = mixing.document_sizes(docs)
    targets = mixing.source_targets(sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS))
    return _with_char_count(
        mixing.mixed_documents(
            docs, mixing.build_mixture(sizes, targets), carried=["lang"]
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return the packed pieces with their ids."""
    return summarize_packed_pieces(pack(docs))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in the folder ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(*COLUMNS)
