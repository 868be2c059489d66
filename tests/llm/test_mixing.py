import random
import re
from collections import Counter, defaultdict

import pytest

from segmentum.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def filled_targets(sizes):
    """Share out the sum by weight again and again until no source is above three times its size."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > 3 * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_}
        for s in full:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
        open_ -= full
    return target


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    names = ["a", "b", "B", "é", "tiny", "z", None]
    rows = [(i, " ".join("w" * rng.randint(1, 3) for _ in range(rng.randint(0, 40))),
             "a" if i % 3 == 0 else rng.choice(names), "x") for i in range(3000)]
    rows = [r for r in rows if r[2] != "tiny" or r[0] % 40 == 1]
    return rows + [(9001, None, "a", None), (9002, "", None, "x"), (9003, "one\ttwo\n three\u00a0x", "b", "y")]


def test_targets_and_taken_words(spark, docs):
    got = mixing.mix_sizes(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in docs)
    words = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in docs}
    source = {r[0]: r[2] for r in docs}
    sizes = Counter()
    for i, n in words.items():
        sizes[source[i]] += n
    want, taken = filled_targets(sizes), defaultdict(int)
    for r in got:
        assert r["size"] == words[r.doc_id] and r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(want[source[r.doc_id]])
        assert r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"])
        taken[source[r.doc_id]] += r.taken
    for name, target in want.items():
        assert abs(taken[name] - target) <= 40
    again = mixing.mix_sizes(spark.createDataFrame(docs[::-1], SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))


def test_mixed_rows_repeat_as_often_as_taken(spark, docs):
    table = spark.createDataFrame(docs, SCHEMA)
    sizes = {r.doc_id: (r["size"], r.taken) for r in mixing.mix_sizes(table).collect()}
    mixed = mixing.mix_documents(table)
    assert mixed.columns == table.columns
    rows = Counter(r.doc_id for r in mixed.collect())
    for key, (size, taken) in sizes.items():
        assert size * rows[key] == taken


def test_empty_tables_and_empty_texts(spark):
    assert mixing.mix_sizes(spark.createDataFrame([], SCHEMA)).count() == 0
    row, = mixing.mix_sizes(spark.createDataFrame([(1, None, None, None)], SCHEMA)).collect()
    assert (row["size"], row.source_size, row.target, row.taken) == (0, 0, 0.0, 0)
