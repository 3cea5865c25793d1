"""Fault injection helper that simulates a job failing mid-write."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from ratingflow.sources.stored import BatchTable


@contextmanager
def stopped_while_writing(table: str, batch: int) -> Iterator[None]:
    """Inject a failure that leaves the batch written without its ``_SUCCESS`` marker, and expect the block to raise."""
    original_write = BatchTable.write

    def write_and_fail(self, df, batch_id):
        original_write(self, df, batch_id)
        if self.path.endswith(table) and batch_id == batch:
            [success_marker] = Path(self.path, f"batch={batch}").glob("*/_SUCCESS")
            success_marker.unlink()
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(BatchTable, "write", write_and_fail)
        yield
