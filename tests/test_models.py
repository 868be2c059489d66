"""Model jobs on the smallest tables against plain NumPy."""

import os

import numpy as np
import pytest

from segmentum.operators.features import CLUSTER_FEATURES, standardize
from segmentum.plans import jobs

KS, RESTARTS = (2, 3), 2


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def features(spark, root):
    """Buyer ids, their unscaled features and the scaled ones."""
    rows = sorted(jobs.customer_features(spark, root).collect(), key=lambda r: r.customer_id)
    raw = np.array([[float(r[c]) for c in CLUSTER_FEATURES] for r in rows])
    deviation = raw.std(axis=0)
    scaled = np.where(deviation > 0, (raw - raw.mean(axis=0)) / np.where(deviation > 0, deviation, 1), 0)
    return [r.customer_id for r in rows], raw, scaled


def test_features_are_standardised(spark, root, features):
    ids, _, scaled = features
    got = {r.customer_id: r[1:] for r in jobs.standardized_features(spark, root).collect()}
    assert sorted(got) == ids
    assert np.allclose([got[i] for i in ids], scaled, atol=1e-9)


def test_constant_feature_becomes_zero(spark):
    rows = spark.createDataFrame([(1, 5.0, 1.0), (2, 5.0, 3.0)], "customer_id long, same double, other double")
    got = standardize(rows, ["same", "other"]).orderBy("customer_id").collect()
    assert [tuple(r) for r in got] == [(1, 0.0, -1.0), (2, 0.0, 1.0)]
