"""Parse CSV records into typed reports, allowing a different column order in each file.

Spark's CSV reader applies one column order to all files and silently repairs malformed quoting,
so records are split and cast with column expressions instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from wakeline.functions import ColumnOrName, as_column, pushdown_barrier
from wakeline.functions.values import missing_to_null_sql
from wakeline.schema import FIELD_NAMES, REPORT_FIELDS

# A field that starts with a quote extends to its closing quote; any other quote is a literal.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
CLOSED_QUOTES_PATTERN = rf'(?:[^"]++|(?<=[^,])"|{_QUOTED_FIELD_PATTERN})*+'
# Matches a line that continues a quoted field, with no text directly after the closing quote.
QUOTE_CONTINUATION_PATTERN = r'(?:[^"]++|"")*+(?:\Z|"(?:,|\r?\n?\Z))'
_VALID_QUOTING_PATTERN = rf'\A(?:[^"]++|(?<=[^,])"|{_QUOTED_FIELD_PATTERN}(?![^,]))*+\z'
_FIELD_PATTERN = f"({_QUOTED_FIELD_PATTERN}|[^,]*+),"

# Validation pattern for each numeric type. MMSI is the only integer field.
NUMBER_PATTERNS = {
    "double": r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z",
    "bigint": r"\A\d{1,18}\z",
}


def split_record(record: ColumnOrName) -> Column:
    """Split a CSV record into unquoted fields, or return null if its quoting is malformed."""
    record = as_column(record)
    fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN))
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(_VALID_QUOTING_PATTERN), transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def with_header_layout(df: DataFrame) -> DataFrame:
    """Replace the ``header`` column with a ``layout`` struct parsed from it.

    The layout holds the index of each report field and each extra column. It is null if a report
    field is missing from the header or duplicated in it.
    """
    headers_sql = (
        "array(" + ", ".join(f"'{field.header}'" for field in REPORT_FIELDS) + ")"
    )
    layout_sql = f"""
        CASE WHEN forall({headers_sql}, wanted -> size(filter(header, h -> h = wanted)) <=> 1)
        THEN named_struct(
            'width', size(header),
            'places', transform({headers_sql}, wanted -> int(array_position(header, wanted)) - 1),
            'extras', filter(
                sequence(0, size(header) - 1), i -> NOT array_contains({headers_sql}, header[i])))
        END"""
    split_df = df.withColumn("header", pushdown_barrier(split_record("header")))
    return split_df.withColumn("layout", pushdown_barrier(expr(layout_sql))).drop(
        "header"
    )


def parse_records(df: DataFrame) -> DataFrame:
    """Parse each ``record`` into typed columns using its file's ``layout``.

    Adds the report fields, ``extras`` (the other columns, as strings) and ``problem``, which is
    ``bad_header``, ``bad_record``, ``bad_number`` or null. If ``problem`` is set, all report
    fields are null.
    """
    passthrough_columns = [name for name in df.columns if name != "layout"]
    raw_df = df.withColumn(
        "cells", pushdown_barrier(split_record("record"))
    ).selectExpr(
        *passthrough_columns,
        """CASE WHEN layout IS NULL THEN 'bad_header'
                WHEN NOT size(cells) <=> layout.width THEN 'bad_record' END AS problem""",
        f"transform(layout.extras, i -> {missing_to_null_sql('get(cells, i)')}) AS extras",
        *(
            f"{missing_to_null_sql(f'get(cells, layout.places[{index}])')} AS {name}"
            for index, name in enumerate(FIELD_NAMES)
        ),
    )
    bad_number_sql = " OR ".join(
        f"NOT {field.name} RLIKE r'{NUMBER_PATTERNS[field.type]}'"
        for field in REPORT_FIELDS
        if field.type in NUMBER_PATTERNS
    )
    problem = expr(
        f"coalesce(problem, CASE WHEN {bad_number_sql} THEN 'bad_number' END)"
    )
    return raw_df.withColumn("problem", pushdown_barrier(problem)).selectExpr(
        *passthrough_columns,
        "problem",
        *(
            f"cast(if(problem IS NULL, {field.name}, NULL) AS {field.type}) AS {field.name}"
            for field in REPORT_FIELDS
        ),
        "extras",
    )
