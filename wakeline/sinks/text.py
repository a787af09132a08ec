"""Export trajectories as tab-separated EWKT for spatial database bulk loads and GIS tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_ewkt(df: DataFrame, path: str) -> None:
    """Write rows (e.g. ``mmsi``, ``vertices``, ``ewkt``) as tab-separated text to a new folder."""
    df.selectExpr(rf"concat_ws('\t', {', '.join(df.columns)})").write.text(path)


def read_ewkt(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_ewkt`, casting the fields to ``schema``."""
    split_df = spark.read.text(path).selectExpr(r"split(value, '\t') AS fields")
    return split_df.select(
        *(
            split_df.fields[index].cast(field.dataType).alias(field.name)
            for index, field in enumerate(schema)
        )
    )
