"""Test that shuffled rows reach their buckets intact, batched into a bounded number of payloads."""

import numpy as np
import pyarrow as pa
import pytest

from ratingflow.llm.parcels import (
    PAYLOAD_SCHEMA,
    ShuffleRouter,
    serialize_table,
    thaw,
    deserialize_tables,
)
from tests.llm.corpus import sort_rows


def test_table_serialization_round_trip():
    source_table = pa.table(
        {
            "place": [5, 2**62, -(2**63)],
            "word": [b"", b"\xff", b"a" * 1_000],
            "size": np.int32([1, 2, 3]),
        }
    )
    for table in (source_table, source_table[:0]):
        assert thaw(pa.scalar(serialize_table(table, "place"))).equals(table)


@pytest.mark.parametrize("fan_out", [3, 256])
def test_delivers_rows_exactly_once_with_bounded_payloads_per_bucket(spark, fan_out):
    num_buckets = 20
    router = ShuffleRouter(num_buckets, fan_out)

    def send(batches):
        for sender in (
            row_id for batch in batches for row_id in batch["id"].to_pylist()
        ):
            payloads = router.send(
                pa.table(
                    {
                        "bucket": np.arange(num_buckets),
                        "sender": np.full(num_buckets, sender),
                    }
                ),
                sender,
            )
            assert len(payloads) <= fan_out
            yield from payloads.to_batches()

    def receive(payloads):
        rows = deserialize_tables(payloads["parcel"])
        assert len(payloads) <= 2 * fan_out and set(rows["bucket"]) == {
            payloads["address"][0]
        }
        return rows

    grouped_payloads = router.deliver(
        spark.range(num_buckets, numPartitions=2).mapInArrow(send, PAYLOAD_SCHEMA)
    )
    received = grouped_payloads.applyInArrow(
        receive, "bucket long, sender long"
    ).collect()
    assert sort_rows(received) == [
        (bucket, sender)
        for bucket in range(num_buckets)
        for sender in range(num_buckets)
    ]
