"""Collect shuffle statistics from the physical plans of a query's scratch tables and final result."""

import io
import re
from collections.abc import Callable
from contextlib import redirect_stdout
from threading import Lock
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from ratingflow.sources import scratch

_SHUFFLE_STAGE_PATTERN = r"ShuffleQueryStage \((\d+)\), Statistics\(sizeInBytes=([\d.]+) (\w+), rowCount=([\d.E+]+)\)"
_BYTES_PER_UNIT = {"B": 1, "KiB": 2**10, "MiB": 2**20, "GiB": 2**30}


class ShuffleStats(NamedTuple):
    columns: set[str]
    rows: float
    size: float


class ShuffleProfiler:
    """Run a query, storing its output in ``result`` and its per-stage shuffle statistics in ``shuffles``."""

    def __init__(self, query: Callable[..., DataFrame], *args) -> None:
        self.shuffles = []
        self._printing = Lock()
        original_write = scratch._write_and_read

        def profile_and_write(df, *write_args):
            self._run(df)
            return original_write(df, *write_args)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(scratch, "_write_and_read", profile_and_write)
            self.result = self._run(query(*args))

    def most_rows(self, *columns: str) -> float:
        """Return the maximum row count among shuffles containing all the given columns, or 0 if none match."""
        return max(
            (
                shuffle.rows
                for shuffle in self.shuffles
                if shuffle.columns >= set(columns)
            ),
            default=0,
        )

    def most_bytes(self) -> float:
        return max(shuffle.size for shuffle in self.shuffles)

    def _run(self, df: DataFrame) -> pa.Table:
        df = df.select("*")
        table = df.toArrow()
        with self._printing, redirect_stdout(io.StringIO()) as plan_buffer:
            df.explain("formatted")
        for node_id, size, unit, row_count in re.findall(
            _SHUFFLE_STAGE_PATTERN, plan_buffer.getvalue()
        ):
            output_line = re.search(
                rf"\n\({node_id}\) ShuffleQueryStage.*\n(.*)", plan_buffer.getvalue()
            )[1]
            self.shuffles.append(
                ShuffleStats(
                    set(re.findall(r"(\w+)#", output_line)),
                    float(row_count),
                    float(size) * _BYTES_PER_UNIT[unit],
                )
            )
        return table
