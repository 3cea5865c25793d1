"""Serialize small Arrow tables into compressed binary payloads for storage and shuffling.

A table with one row per word or token is many times larger as Spark rows than its source text. Batched into
payloads, its sorted columns compress to a few bits per row, and Spark shuffles one value instead of thousands.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratingflow.llm.arrays import find_run_offsets

PAYLOAD_SCHEMA = "origin long, address long, parcel binary"


def serialize_table(table: pa.Table, *delta_columns: str) -> bytes:
    """Serialize a table of integer and binary columns to Parquet bytes, delta-encoding ``delta_columns``."""
    encodings = {
        field.name: (
            "BYTE_STREAM_SPLIT"
            if pa.types.is_integer(field.type)
            else "DELTA_LENGTH_BYTE_ARRAY"
        )
        for field in table.schema
    }
    encodings |= {
        name: "DELTA_BINARY_PACKED" for name in delta_columns if name in encodings
    }
    sink = pa.BufferOutputStream()
    options = dict.fromkeys(
        ("use_dictionary", "write_statistics", "store_schema"), False
    )
    pq.write_table(
        table, sink, compression="zstd", column_encoding=encodings, **options
    )
    return sink.getvalue().to_pybytes()


def thaw(parcel: pa.Scalar) -> pa.Table:
    """Deserialize a payload written by ``serialize_table``."""
    return pq.ParquetFile(parcel.as_buffer()).read(use_threads=False)


def deserialize_tables(payloads: Iterable[pa.Scalar]) -> pa.Table:
    """Deserialize one or more payloads and concatenate them into a single table."""
    return pa.concat_tables(map(thaw, payloads)).combine_chunks()


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema. Call this on the driver, not in a task."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def union_with_schema(schema: pa.Schema, *tables: pa.Table) -> pa.Table:
    """Union tables with different columns into a single task output, filling missing columns with nulls."""
    return pa.concat_tables([schema.empty_table(), *tables], promote_options="default")


def make_block_id(block_index: int) -> int:
    """Combine the current partition ID and ``block_index`` into a block ID that is unique within the stage."""
    return TaskContext.get().partitionId() << 32 | block_index


@dataclass(frozen=True)
class ShuffleRouter:
    """Route rows from many senders to ``buckets`` buckets, based on their ``bucket`` column.

    On a large corpus, one payload per sender and bucket would hold only a single row, so each sender writes at most
    ``fan_out`` payloads. With more buckets than that, a payload is addressed to a range of buckets, merged with those
    of ``fan_out`` other senders and split again. Each ``fan_out``-fold growth of the corpus adds one shuffle.
    """

    buckets: int
    fan_out: int = 256
    rising: tuple[str, ...] = ()

    def send(self, table: pa.Table, sender_id: int) -> pa.Table:
        """Build ``PAYLOAD_SCHEMA`` rows in a task. ``sender_id`` must be below ``buckets`` but need not be unique."""
        return self._wrap(table, sender_id, self._spans()[0])

    def deliver(self, payloads_df: DataFrame) -> GroupedData:
        """Shuffle payloads to their destination and group them by ``address``, which is then their rows' bucket."""
        for range_size in self._spans()[1:]:
            payloads_df = self._grouped(payloads_df, "origin", "address").applyInArrow(
                self._relay(range_size), PAYLOAD_SCHEMA
            )
        return self.meet(payloads_df)

    def meet(self, df: DataFrame) -> GroupedData:
        """Group rows by the bucket in their ``address`` column, for cogrouping with the output of ``deliver``."""
        return self._grouped(df, "address")

    def _grouped(self, df: DataFrame, *keys: str) -> GroupedData:
        return df.repartition(self.buckets, *keys).groupBy(*keys)

    def _spans(self) -> list[int]:
        """Return the number of buckets that one address covers at each shuffle stage."""
        range_sizes = [1]
        while range_sizes[0] * self.fan_out < self.buckets:
            range_sizes.insert(0, range_sizes[0] * self.fan_out)
        return range_sizes

    def _relay(self, range_size: int) -> Callable[[pa.Table], pa.Table]:
        return lambda payloads: self._wrap(
            deserialize_tables(payloads["parcel"]),
            payloads["origin"][0].as_py(),
            range_size,
        )

    def _wrap(self, table: pa.Table, sender_id: int, range_size: int) -> pa.Table:
        addresses = table["bucket"].to_numpy() // range_size
        order = np.argsort(addresses, kind="stable")
        table, offsets = table.take(order), find_run_offsets(addresses[order])
        payloads = [
            serialize_table(table[start:end], "bucket", *self.rising)
            for start, end in pairwise(offsets)
        ]
        # Each relay merges as many senders as a sender has addresses, so it holds about one sender's worth of data.
        origin = sender_id // min(self.fan_out, -(-self.buckets // range_size))
        return pa.table(
            {
                "origin": np.full(len(payloads), origin, np.int64),
                "address": addresses[order[offsets[:-1]]].astype(np.int64),
                "parcel": pa.array(payloads, pa.binary()),
            }
        )
