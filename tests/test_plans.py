"""Per-customer work never funnels through one partition or a Python UDF."""

import os

import pytest

from segmentum.plans import jobs


@pytest.mark.parametrize("name", ["rfm_features", "rfm_segments_qcut", "rfm_segments_ntile",
                                  "global_spend_rank", "category_by_segment",
                                  "recency_monetary_scatter"])
def test_no_single_partition_or_python(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
