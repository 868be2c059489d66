"""Bucket formulas against pandas quantile cuts of ranks and SQL NTILE semantics."""

import pandas as pd
from pyspark.sql import functions as F

from segmentum.functions.scoring import ntile_bucket, qcut_bucket, segment_ntile, segment_qcut


def _ntile(r, n, q=5):
    size, extra = divmod(n, q)
    bounds, start = [], 0
    for t in range(q):
        start += size + (1 if t < extra else 0)
        bounds.append(start)
    return next(t + 1 for t, b in enumerate(bounds) if r <= b)


def test_formulas_for_every_size_up_to_200(spark):
    rows = [(r, n) for n in range(2, 201) for r in range(1, n + 1)]
    got = spark.createDataFrame(rows, "r long, n long").select(
        "r", "n", qcut_bucket("r", "n").alias("q"), ntile_bucket("r", "n").alias("t")).collect()
    expect_q = {}
    for n in range(2, 201):
        cut = pd.qcut(pd.Series(range(1, n + 1), dtype=float), 5, labels=False) + 1
        for r, b in zip(range(1, n + 1), cut):
            expect_q[(r, n)] = int(b)
    assert {(x.r, x.n): x.q for x in got} == expect_q
    assert all(x.t == _ntile(x.r, x.n) for x in got)


def test_segment_thresholds(spark):
    df = spark.range(3, 16).select(F.col("id").cast("int").alias("t"))
    got = {r.t: (r.q, r.s) for r in df.select("t", segment_qcut("t").alias("q"),
                                              segment_ntile("t").alias("s")).collect()}
    assert [got[t][0] for t in range(3, 16)] == (["Lost"] * 3 + ["At Risk"] * 2 + ["Potential"] * 3
                                                 + ["Loyal"] * 2 + ["Champion"] * 3)
    assert [got[t][1] for t in range(3, 16)] == (["Lost"] * 2 + ["At Risk"] * 2 + ["Potential"] * 3
                                                 + ["Loyal"] * 3 + ["Champion"] * 3)
