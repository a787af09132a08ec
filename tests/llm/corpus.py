"""Test corpus builders. All words, texts, sites and personal data in the tests are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGE_SCHEMA = "page_id bigint, url string, html string"

# Syllables and stop words for three synthetic languages.
LANGUAGES = {
    "ka": ("ka ri to mun sel va pi nok", "ta ko mi na se"),
    "lo": ("lô bré ju ait eau què phi don", "le du à et où"),
    "zh": ("жа ли мо сту вер ны ки пол", "и на по же от"),
}
# Edge cases for word splitting, line splitting and Unicode handling.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "one two three four",
        "\n a  b \n\n a  b \n a  b",
    ),
    *(
        "no\xa0break em\x85next\x1cfile",
        "😀 é́ İ ß \0 ΟΔΟΣ",
        "ha " * 700,
        "y" * 5_000,
        "12 + 3",
    ),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: Random, num_words: int, lang: str = "ka") -> str:
    """Generate text in a synthetic language, with about a third of the words being stop words."""
    syllables, stop_words = (part.split() for part in LANGUAGES[lang])

    def generate_word() -> str:
        if rng.random() < 1 / 3:
            return rng.choice(stop_words)
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(
        generate_word() + ("." if rng.random() < 0.08 else "") for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["ek", "ol", "um"])
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with three partitions. Omitted trailing columns are null."""
    return make_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's output or temporary columns."""
    return df.withColumns(dict.fromkeys([*names, "count", "row", "a.b"], lit("clash")))
