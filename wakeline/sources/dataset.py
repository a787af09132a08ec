"""Reader for a folder of Parquet inputs: report feeds, sea areas and a legacy database export."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wakeline.schema import AREA_SCHEMA, RELATIONAL_SCHEMAS, REPORT_SCHEMA
from wakeline.sources.countries import read_country_sheet

# Maps each exported table to its file name.
_EXPORT_FILES = {
    "ship_type": "stored_ship_type",
    "mobile_type": "stored_mobile_type",
    "nav_status": "stored_nav_status",
    "mid": "stored_mid",
    "vessel": "stored_vessel",
    "ais_message": "stored_message",
    "vessel_trajectory": "stored_trajectory",
}

FILE_SCHEMAS = {
    "ais_reports": REPORT_SCHEMA,
    "offshore_reports": REPORT_SCHEMA,
    "report_archives": "archive_id bigint, file_name string, content binary",
    "report_lines": "line_id bigint, file_name string, line string",
    "sea_areas": AREA_SCHEMA,
} | {file_name: RELATIONAL_SCHEMAS[table] for table, file_name in _EXPORT_FILES.items()}


@dataclass(frozen=True)
class Dataset:
    """Reads ``<folder>/<name>.parquet`` with the declared schema of each input."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def reports(self) -> DataFrame:
        """Read the raw reports, which are parsed into columns but not cleaned."""
        return self._read("ais_reports")

    def offshore_reports(self) -> DataFrame:
        """Read the raw reports from the satellite feed that supplements the main feed."""
        return self._read("offshore_reports")

    def archives(self) -> DataFrame:
        """Read the raw zipped CSV files, one archive per row."""
        return self._read("report_archives")

    def lines(self) -> DataFrame:
        """Read the uncompressed CSV files, one line per row."""
        return self._read("report_lines")

    def country_sheet(self) -> DataFrame:
        """Read the sheet of maritime country codes."""
        return read_country_sheet(self.spark, self.path("country_codes"))

    def areas(self) -> DataFrame:
        """Read the ports, anchorages and other charted areas."""
        return self._read("sea_areas")

    def stored(self, table: str) -> DataFrame:
        """Read one of the seven tables exported from the legacy database."""
        return self._read(_EXPORT_FILES[table])

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(FILE_SCHEMAS[name]).parquet(self.path(name))
