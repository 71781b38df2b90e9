"""Tests for text slicing and Arrow batch size limits."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowweir.llm.texts import (
    BATCH_BYTES,
    BATCH_SETTING,
    limit_arrow_batch_size,
    slices,
)


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=30)))
def test_slices_cover_all_texts_and_exceed_size_limit_by_at_most_one_text(texts):
    chunks = [
        texts[chunk_slice] for chunk_slice in slices(pa.array(texts, pa.string()), 10)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(chunk and len("".join(chunk[:-1])) < 10 for chunk in chunks)


def test_limits_arrow_batch_size_for_long_documents(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    limit_arrow_batch_size(spark)
    texts_df = spark.range(300, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), 50_000, "x")
    )
    batch_sizes = [
        row.size for row in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
    ]
    assert sum(batch_sizes) >= 300 * 50_000 and max(batch_sizes) < 1.1 * BATCH_BYTES


def test_preserves_batch_size_limit_set_in_session_config(spark, configure):
    limit_arrow_batch_size(spark)
    configure({BATCH_SETTING: "12345678"})
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_SETTING) == "12345678"
