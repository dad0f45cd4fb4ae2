import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from droveway.llm.batches import (
    SLICE_BYTES,
    BoundedCache,
    row_ranges,
    use_small_batches,
)


def test_slices_cover_all_rows_without_splitting_oversized_rows():
    assert list(row_ranges(np.array([3, 0, 3, 50, 1, 0]), 5)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(row_ranges(np.array([], int), 5)) == []


def test_cache_respects_size_limit():
    cache = BoundedCache(str.encode, limit_bytes=1000)
    assert (
        all(cache[str(number)] == b"%d" % number for number in range(100))
        and len(cache) <= 5
    )


def test_arrow_batch_size_is_limited(spark):
    @F.arrow_udf("bigint")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    use_small_batches(spark)
    df = spark.range(2000, numPartitions=1).selectExpr(
        "rpad(string(id), 10000, 'x') AS text"
    )
    sizes_df = df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    assert (
        max(row.n for row in sizes_df.union(df.select(batch_bytes("text"))).collect())
        < 3 * SLICE_BYTES
    )
