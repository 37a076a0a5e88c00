import gc
import pickle
import weakref

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf, col, lit, repeat, when

from evenkeel.llm.quality import SubwordModel, SubwordSettings
from evenkeel.llm.workers import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    cache_per_worker,
    use_small_batches,
)


def test_arrow_udf_receives_untruncated_texts_in_small_batches(spark):
    @arrow_udf("array<bigint>")
    def measure_sizes(texts: pa.Array) -> pa.Array:
        return pa.array([[len(text.as_py()), len(texts)] for text in texts])

    session = spark.newSession()
    use_small_batches(session)
    length = when(col("id") == 0, 2 * BATCH_BYTES).otherwise(BATCH_BYTES // 4)
    texts_df = session.range(0, 13, 1, 1).select(repeat(lit("x"), length).alias("text"))
    lengths, batch_sizes = zip(
        *texts_df.select(measure_sizes("text")).toArrow()[0].to_pylist(), strict=True
    )
    assert lengths == (2 * BATCH_BYTES, *[BATCH_BYTES // 4] * 12)
    assert max(batch_sizes) <= 4


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    use_small_batches(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"


def test_worker_cache_frees_evicted_object_with_reference_cycle(spark):
    class SelfReferencing:
        def __init__(self):
            self.itself = self

    gc.disable()
    try:
        evicted_ref = weakref.ref(cache_per_worker(spark, SelfReferencing)())
        get_cached = cache_per_worker(spark, SelfReferencing)
        assert get_cached() is get_cached()
        assert evicted_ref() is None
    finally:
        gc.enable()


def test_quality_model_pickles_to_one_weight_per_bucket():
    settings = SubwordSettings(min_steps=10)
    model = SubwordModel.fit(["one one one", "two three"], np.arange(2), settings)
    assert len(pickle.dumps(model)) < 1.01 * (4 << settings.bucket_bits)
