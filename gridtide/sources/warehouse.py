"""The output directory of a job."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from gridtide.sources.tables import StoredTable
from gridtide.workspace import new_scratch_path


@dataclass(frozen=True)
class Warehouse:
    """A directory with one subdirectory per table, export or model."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> Self:
        """Return the warehouse at ``output_dir``, defaulting to a new one under the checkpoint directory."""
        return cls(spark, output_dir or new_scratch_path(spark, "output"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the warehouse."""
        return f"{self.root}/{name}"

    def table(self, name: str, schema: str, **table_options) -> StoredTable:
        """Return the partitioned table ``name``. ``table_options`` are forwarded to :class:`StoredTable`."""
        return StoredTable(self.spark, self.path(name), schema, **table_options)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the unpartitioned table ``name``, such as a report or a model, and read it back."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))
