"""Reader for the country sheet, which maps Maritime Identification Digits (MIDs) to countries."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.schema import COUNTRY_SHEET_SCHEMA

# Column headers used in the published sheet.
DIGIT_HEADER = "Digit"
COUNTRY_HEADER = "Allocated to"


def read_country_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read ``row_no``, ``digit`` and ``allocated_to`` from a ``.csv`` file or a Parquet table.

    A CSV file must contain the published headers, in any order. Rows without a numeric code, such
    as footnotes, get a null ``digit``.
    """
    if not path.lower().endswith(".csv"):
        return spark.read.schema(COUNTRY_SHEET_SCHEMA).parquet(path)
    # Spark never splits a file in multiLine mode, so the generated IDs follow the row order.
    sheet_df = spark.read.csv(path, header=True, escape='"', multiLine=True)
    for header in (DIGIT_HEADER, COUNTRY_HEADER):
        if header not in sheet_df.columns:
            raise ValueError(f'The country sheet {path} has no column "{header}".')
    return sheet_df.selectExpr(
        "monotonically_increasing_id() + 1 AS row_no",
        f"try_cast(`{DIGIT_HEADER}` AS bigint) AS digit",
        f"`{COUNTRY_HEADER}` AS allocated_to",
    )
