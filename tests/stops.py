"""Fault injection for simulating a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from gridtide.sources.tables import StoredTable


@contextmanager
def stopped_at(
    table_name: str, *, after_writing: bool = False, losing_partitions: bool = False
) -> Iterator[None]:
    """Inject a failure at the first overwrite of the named table and assert that the block raises it.

    The failure occurs before the write by default, or after it with ``after_writing``. ``losing_partitions``
    simulates a failure mid-commit, when the old files are deleted but the new ones are not yet in place.
    """
    original_overwrite = StoredTable.overwrite

    def failing_overwrite(table: StoredTable, df, partitions=None) -> None:
        if not table.path.endswith(f"/{table_name}"):
            original_overwrite(table, df, partitions)
            return
        if after_writing or losing_partitions:
            original_overwrite(
                table, df.limit(0) if losing_partitions else df, partitions
            )
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(StoredTable, "overwrite", failing_overwrite)
        yield
