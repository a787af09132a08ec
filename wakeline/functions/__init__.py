"""Column expressions that use only built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name or SQL expression to a Column; return a Column unchanged."""
    return expr(value) if isinstance(value, str) else value


def sql_columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for use in methods such as ``agg``."""
    return [expr(expression) for expression in expressions]


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters reuse it. Must be selected as a top-level column.

    Catalyst inlines a projected expression into every filter that it pushes below the projection.
    It cannot push such a filter below a generator, so an expensive parse runs only once per row.
    """
    return explode(array(value))
