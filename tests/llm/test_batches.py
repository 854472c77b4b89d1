"""Long texts reach Python in small batches, so that workers hold few of them at once."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedpulse.llm import jaccard, packing, pii, quality
from feedpulse.session import BATCH_BYTES_KEY, use_small_batches


def sizes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"bytes": pa.array([batch.nbytes], pa.int64())})


@pytest.fixture
def unlimited(spark):
    """The session without a limit set."""
    spark.conf.unset(BATCH_BYTES_KEY)
    yield spark
    spark.conf.unset(BATCH_BYTES_KEY)


@pytest.mark.parametrize("step", [
    quality.keep_passing, quality.rule_ledger, jaccard.near_duplicates, pii.find_personal_data, pii.mask_personal_data,
    packing.pack_documents,
])
def test_long_texts_come_in_small_batches(unlimited, step):
    docs = unlimited.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 40_000).alias("text"))
    step(docs)
    found = docs.mapInArrow(sizes, "bytes long").agg(F.max("bytes"), F.sum("bytes")).first()
    assert found[0] < 2_000_000 < 8_000_000 <= found[1]


def test_packing_takes_shards_of_several_batches(unlimited):
    docs = unlimited.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 40_000).alias("text"))
    packed = packing.pack_documents(docs).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens")).collect()
    assert len(packed) == 40 and all(r.n == r.tokens > 40_000 for r in packed)


def test_a_limit_of_the_session_stays(unlimited):
    unlimited.conf.set(BATCH_BYTES_KEY, "8m")
    assert use_small_batches(unlimited).conf.get(BATCH_BYTES_KEY) == "8m"
