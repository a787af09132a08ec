"""Reference DuckDB SQL that defines each query's expected result, not optimized for scale.

A statement reads the dataset's files as views of the same names, and may use the common table
expressions in ``terms.sql``.
"""

import re
from importlib.resources import files

from wakeline.functions.values import MISSING_TOKENS

# Macros available to statements. Arguments must not contain parentheses or commas.
_MACROS = {
    "distance_m": """
        CASE WHEN {0} IS NOT NULL THEN 2 * 6371000 * asin(sqrt(least(1,
            pow(sin(radians({2} - {0}) / 2), 2)
            + cos(radians({0})) * cos(radians({2})) * pow(sin(radians({3} - {1}) / 2), 2)))) END""",
    "valid_time": r"""
        CASE WHEN regexp_full_match({0}, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d?:\d\d?')
        AND {0} NOT LIKE '%/0000 %' THEN try_strptime({0}, '%d/%m/%Y %H:%M:%S') END""",
    "whole": "try_cast(trunc({0}) AS INTEGER)",
    "text_or_null": f"CASE WHEN {{0}} NOT IN {MISSING_TOKENS} THEN {{0}} END",
    "number_or_null": "CASE WHEN NOT isnan({0}) THEN {0} END",
    "is_known": "{0} NOT IN ('Unknown', 'Undefined')",
    "ewkt_of": """
        'SRID=4326;LINESTRINGM' || if(len({0}) = 0, ' EMPTY', '(' || replace(
            array_to_string([printf('%.6f %.6f %.0f', p.x, p.y, p.m + 0) FOR p IN {0}], ','),
            '-0.000000', '0.000000') || ')')""",
}


def get_statement(name: str) -> str:
    """Return the complete SQL statement for the query function ``name``."""
    return build_standalone_statement(_read(name))


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    file_names = (path.name for path in files(__name__).iterdir())
    return sorted(
        {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}
        - {"terms"}
    )


def build_standalone_statement(query: str) -> str:
    """Make ``query`` self-contained by prepending the shared CTEs and expanding macros."""
    statement = f"{_read('terms')}\nSELECT * FROM (\n{query}\n)"
    return re.sub(
        rf"\b({'|'.join(_MACROS)})\(([^()]*)\)",
        lambda match: f"({_MACROS[match[1]].format(*match[2].split(','))})",
        statement,
    )


def _read(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
