import random
import zlib

import pytest

from segmentum.llm import shards

SCHEMA = "doc_id long, text string, shard string"


def fewest_capacity(sizes, parts):
    """Smallest largest sum over all ways to cut ``sizes`` into ``parts`` contiguous pieces."""
    if parts == 1:
        return sum(sizes)
    return min(max(sum(sizes[:cut]), fewest_capacity(sizes[cut:], parts - 1))
               for cut in range(len(sizes) + 1))


def test_capacity_and_cuts_match_brute_force():
    rng = random.Random(1)
    for _ in range(60):
        sizes = [rng.randint(1, 30) for _ in range(rng.randint(1, 9))]
        parts = rng.randint(1, 4)
        best = fewest_capacity(sizes, parts)
        assert shards.smallest_capacity(sizes, parts) == best
        cuts = shards.contiguous_cuts(sizes, parts)
        assert len(cuts) == parts and cuts[0] == 0
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, [*cuts[1:], len(sizes)])) <= best


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def test_every_row_gets_a_slot_and_copies_stay_together(spark):
    rng = random.Random(2)
    rows = [(i, "copy" if i % 3 == 0 else "w" * rng.randint(0, 200) + str(i), "x") for i in range(900)]
    rows += [(1000, None, None), (1001, "", "y"), (7, rows[7][1], "x"), (1002, "日本語", None)]
    got = rows_of(shards.assign_shards(spark.createDataFrame(rows, SCHEMA), 8))
    assert sorted(r["doc_id"] for r in got) == sorted(r[0] for r in rows)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in got:
        data = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
    home = {}
    for r in got:
        assert home.setdefault(texts[r["doc_id"]], r["shard"]) == r["shard"]
    for shard in range(8):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    totals = [sum(r["size"] for r in got if r["shard"] == shard) for shard in range(8)]
    assert min(totals) > 0.9 * sum(totals) / 8 and max(totals) < 1.1 * sum(totals) / 8


def test_a_text_above_an_equal_share_gets_its_own_shard():
    plan = shards.plan_shards([(3, 1000, 10), (1, 50, 5), (9, 50, 5), (20, 60, 6)], 3)
    assert plan.alone == {3: 0} and plan.capacity == 1000 and plan.rows_before == [0, 10, 20]


def test_no_rows(spark):
    assert shards.assign_shards(spark.createDataFrame([], SCHEMA), 4).count() == 0


def test_written_shards_hold_every_row(spark, tmp_path):
    rows = [(i, f"text {i}") for i in range(50)]
    shards.write_shards(spark.createDataFrame(rows, "doc_id long, text string"), f"{tmp_path}/out", 4)
    got = spark.read.parquet(f"{tmp_path}/out")
    assert sorted((r.doc_id, r.text) for r in got.collect()) == rows
    assert {r.shard for r in got.collect()} == {0, 1, 2, 3}


@pytest.mark.parametrize("count", [1, 2])
def test_fewer_texts_than_shards(spark, count):
    rows = [(i, f"text {i}", None) for i in range(count)]
    got = rows_of(shards.assign_shards(spark.createDataFrame(rows, SCHEMA), 5))
    assert len(got) == count and all(r["slot"] == 0 for r in got)
