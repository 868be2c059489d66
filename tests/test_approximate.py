"""Approximate operators against their exact counterparts, with the stated error bounds."""

import os

import pytest

from segmentum.operators import rfm
from segmentum.plans import jobs


def _boundaries(n, q=5):
    def bucket(r):
        return 1 if n == 1 else max(1, ((r - 1) * q + n - 2) // (n - 1))
    return [r for r in range(2, n + 1) if bucket(r) != bucket(r - 1)]


@pytest.mark.parametrize("eps", [0.01, 0.2])
def test_approx_scores_stay_near_exact(spark, data_dir, eps):
    root = os.path.join(data_dir, "sf0.01")
    latest = jobs.latest_purchases(spark, root)
    feats = rfm.rfm_features(latest).checkpoint()
    exact = rfm.score_qcut(feats, keep_ranks=True).collect()
    approx = {r.customer_id: r for r in rfm.approx_scores_qcut(feats, eps).collect()}
    n = len(exact)
    cuts = _boundaries(n)
    assert len(approx) == n
    for e in exact:
        a = approx[e.customer_id]
        for score, rank in (("r_score", e.r_rank), ("f_score", e.f_rank), ("m_score", e.m_rank)):
            if a[score] != e[score]:
                assert abs(a[score] - e[score]) == 1
                assert min(abs(rank - c) for c in cuts) <= eps * n
        if eps == 0.01:
            assert (a.r_score, a.f_score, a.m_score) == (e.r_score, e.f_score, e.m_score)
