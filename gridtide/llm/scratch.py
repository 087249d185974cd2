"""Intermediate tables for a single operator, written to shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridtide.sources import files
from gridtide.workspace import get_checkpoint_dir

# Spark's default 64 MB Arrow batches cost each task several times that in off-heap and Python memory.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# Clean up shuffle files after each step, so peak disk usage is that of the largest step rather than the sum of all.
_SCRATCH_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **SMALL_ARROW_BATCH_CONF,
}


class ScratchSpace:
    """A directory of intermediate tables that are written once and read by later steps."""

    def __init__(self, directory: str):
        self._folder = directory
        self._saved: dict[DataFrame, ExitStack] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet and return a DataFrame that reads it back."""
        spark, exit_stack = df.sparkSession, ExitStack()
        path = f"{exit_stack.enter_context(files.working_folder(spark, self._folder))}/rows"
        df.write.parquet(path, compression="zstd")
        saved_df = spark.read.schema(df.schema).parquet(path)
        self._saved[saved_df] = exit_stack
        return saved_df

    def replace(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Save ``new_df``, then delete ``old_df`` if it was saved in this scratch space."""
        saved_df = self.save(new_df)
        self._saved.pop(old_df, ExitStack()).close()
        return saved_df


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Create a scratch directory that is deleted when the block succeeds. Checkpoint anything that must outlive it.

    Inside the block, two session settings are overridden to reduce disk and memory usage.
    """
    previous_conf = set_session_conf(spark, _SCRATCH_CONF)
    try:
        with files.working_folder(spark, get_checkpoint_dir(spark)) as directory:
            yield ScratchSpace(directory)
    finally:
        set_session_conf(spark, previous_conf)


def set_session_conf(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    """Apply session settings and return their previous values."""
    previous_conf = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    return previous_conf


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
