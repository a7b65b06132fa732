"""The bucketed as-of helpers against a brute-force scan, with buckets small enough to matter."""

import random

from pyspark.sql import functions as F


def _rows():
    rnd = random.Random(7)
    rows = []
    for seq in range(1, 400):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None])
        value = rnd.choice([None, rnd.randint(-5, 9)])
        rows.append((key, seq, value))
    return rows


def test_global_rank_is_dense_and_ordered(spark):
    from souk.functions.keys import global_rank

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(8)
    ranked = global_rank(df, [F.col("v").desc()]).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 5001))
    assert all(r["rank"] == 5000 - r["v"] for r in ranked)
