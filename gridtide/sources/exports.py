"""CSV and JSON exports for consumers that do not use Spark."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from gridtide.sources.tables import StoredTable

_CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "escape": '"',
    # Region codes are compared exactly, so their whitespace and line breaks must be preserved.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    """Build a reader that treats empty cells as null. A sentinel ``nullValue`` preserves quoted empty strings."""
    return spark.read.format("csv").options(**_CSV_OPTIONS, nullValue="\0")


def _csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Build a writer that formats timestamps like ``2025-04-09 13:45:00``. The cast omits zero fractional seconds."""
    timestamp_casts = {
        name: col(name).cast("string")
        for name, dtype in rows.dtypes
        if dtype == "timestamp_ntz"
    }
    return rows.withColumns(timestamp_casts).write.format("csv").options(**_CSV_OPTIONS)


@dataclass(frozen=True)
class DailyCsvExport(StoredTable):
    """Date-partitioned CSV export with headers and nulls as empty cells. File names sort in time order."""

    order: Sequence[str] = ("time", "region")

    def _clustered(self, rows: DataFrame) -> DataFrame:
        sort_columns = [self.partition, *self.order]
        return (
            rows.select(*self.columns)
            .repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
        )

    def _reader(self) -> DataFrameReader:
        return _csv_reader(self.spark)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return _csv_writer(rows).partitionBy(self.partition)


def write_csv_snapshot(rows: DataFrame, path: str) -> None:
    """Overwrite a full-table CSV snapshot. Rows are sorted by date and time across files in name order."""
    _csv_writer(rows.orderBy("date", "time", "region")).save(path, mode="overwrite")


def read_csv_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a snapshot written by :func:`write_csv_snapshot`."""
    return _csv_reader(spark).load(path, schema=schema)


def write_json_documents(documents: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines files, one document per row."""
    documents.write.json(path, mode="overwrite")


def read_json_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read documents written by :func:`write_json_documents`, failing on any malformed record."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")
