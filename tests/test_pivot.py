"""The segment x category map holds the same spend as the category share grid."""

import os

import pytest

from segmentum.functions.scoring import SEGMENTS
from segmentum.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pivot_matches_share_grid(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    pivot = {r.rfm_segment: r.spend for r in jobs.category_pivot(spark, root).collect()}
    share = jobs.category_share(spark, root).collect()
    assert sorted(pivot) == sorted(SEGMENTS)
    keys = {frozenset(m) for m in pivot.values()}
    assert len(keys) == 1
    grid = {(r.rfm_segment, r.category): r.spend for r in share}
    assert {(s, c): v for s, m in pivot.items() for c, v in m.items()} == grid
    for seg in SEGMENTS:
        pcts = [r.pct for r in share if r.rfm_segment == seg and r.pct is not None]
        if pcts:
            assert sum(pcts) == pytest.approx(100.0)
