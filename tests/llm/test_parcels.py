from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tableferry.llm.parcels import SHUFFLE_BLOCK_SCHEMA, RecordShuffler
from tableferry.llm.words import mix_bits
from tests.llm.support import get_executed_plan
from tests.support import to_multiset

RECORD_DTYPE = np.dtype([("key", "<i8"), ("number", "<u2")])


def make_records(keys):
    return np.array([(key, i % 2**16) for i, key in enumerate(keys)], RECORD_DTYPE)


@pytest.mark.parametrize("buckets", [1, 256, 257, 20_000_000, 2**40])
def test_blocks_per_batch_are_bounded_by_fan_out(buckets):
    records = make_records(range(30_000))
    shuffler = RecordShuffler(RECORD_DTYPE, buckets, fan_out=256)
    blocks = shuffler.pack(records, records["key"], kind=3)
    assert len(blocks) <= 256
    assert np.array_equal(np.sort(shuffler.unpack(blocks, kind=3)), records)
    assert (
        len(shuffler.unpack(blocks, kind=2))
        == len(shuffler.pack(records[:0], np.arange(0), 3))
        == 0
    )


@pytest.mark.parametrize(("buckets", "relays"), [(20, 0), (21, 1), (7_999, 2)])
def test_records_are_routed_to_their_hash_bucket(spark, buckets, relays):
    records = make_records([*range(-300, 300), *[7] * 300])
    shuffler = RecordShuffler(RECORD_DTYPE, buckets, fan_out=20)
    batches = [(0, records[:500]), (0, records[500:]), (1, records[::5])]
    packed = pa.Table.from_batches(
        [shuffler.pack(batch, batch["key"], kind) for kind, batch in batches]
    )
    shuffled_df = shuffler.deliver(spark.createDataFrame(packed, SHUFFLE_BLOCK_SCHEMA))
    assert get_executed_plan(shuffled_df).count("Exchange") == relays
    assert to_multiset(
        (block["bucket"][0].as_py(), kind, *record)
        for block in shuffled_df.toArrow().to_batches(1)
        for kind in (0, 1)
        for record in shuffler.unpack(block, kind).tolist()
    ) == to_multiset(
        (bucket, kind, *record)
        for kind, batch in batches
        for bucket, record in zip(
            (mix_bits(batch["key"]) % buckets).tolist(), batch.tolist()
        )
    )
