"""Steps stored in the shared folder leave little behind and pass texts on in small batches."""

import time

import pyarrow as pa
from pyspark.sql import functions as F

from marquee.llm import repeated_passages
from marquee.llm.storage import STEP_CONF, stored


def test_a_stored_step_leaves_no_shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: str(blocks.getAllFiles()).count(".data")
    before, settings = shuffles(), [spark.conf.get(key, None) for key in STEP_CONF]
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count()
    assert len(stored(counts, "counts").collect()) == 100
    ends = time.time() + 20
    while shuffles() > before and time.time() < ends:
        time.sleep(0.1)
    assert shuffles() <= before
    assert [spark.conf.get(key, None) for key in STEP_CONF] == settings


def test_texts_reach_python_in_small_batches(spark):
    sizes = lambda batches: (pa.record_batch({"n": pa.array([b.nbytes])}) for b in batches)
    texts = spark.range(0, 6_000, 1, 1).select(F.repeat(F.lit("x"), 4_000).alias("text"))
    got = [r["n"] for r in stored(texts.mapInArrow(sizes, "n bigint"), "sizes").collect()]
    assert sum(got) > 24_000_000 and max(got) < 5_000_000


def test_removing_repeats_shuffles_the_texts_once(spark, documents):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = repeated_passages.remove_repeats(documents([f"{'same ' * 40}{i}" for i in range(4)]))
        left.collect()
        plan = left._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert "ReusedExchange" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
