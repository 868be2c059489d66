import os
import random

import duckdb
import numpy as np
import pytest

from segmentum.llm import divergence, queries
from segmentum.llm.reference_sql import SOURCE_DIFFERENCES_SQL

SCHEMA = "lang string, source string, text string, term string, rank int"


def test_gallop_finds_the_place_of_every_number():
    rng = np.random.default_rng(1)
    for _ in range(50):
        few, many = (np.unique(rng.integers(0, 50_000, rng.integers(0, n))) for n in (900, 30_000))
        assert (divergence.gallop(few, many) == np.searchsorted(many, few)).all()


def test_merged_prices_match_term_by_term():
    rng = random.Random(2)
    for _ in range(100):
        a, b = ({t: rng.randint(1, 9) for t in rng.sample(range(60), rng.randint(0, 50))} for _ in range(2))
        terms = a.keys() | b.keys()
        p, q = ([1 + 10**9 * (side.get(t, 0) + 1) // total for t in terms] for side, total in ((a, 500), (b, 70)))
        arrays = [tuple(np.array(list(x), np.int64) for x in (sorted(side), map(side.get, sorted(side)))) for side in (a, b)]
        assert divergence.merged_prices(*arrays, 500, 70) == (
            sum((x - y) ** 2 // y for x, y in zip(p, q)), sum((x - y) ** 2 // x for x, y in zip(p, q)), len(terms))


def test_frequency_is_exact_for_large_counts():
    for count, total in [(0, 1), (3 * 10**12, 10**13), (10**13 - 2, 10**13 - 1)]:
        assert divergence.frequency(count, total) == 1 + 10**9 * (count + 1) // total


def expected(documents):
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM {documents}")
        return sorted(db.execute(SOURCE_DIFFERENCES_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_match_reference(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    found = queries.source_differences(spark, root)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == expected(f"read_parquet('{root}/documents.parquet')")


def test_nulls_empty_texts_and_several_blocks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(divergence, "BLOCK", 4)
    rng = random.Random(3)
    letters = ["a", "B", "ß", "日本", "x1y", "c'd", "e"]
    rows = [(rng.choice(["en", None, ""]), rng.choice(["s", "t", None]),
             rng.choice([None, "", "12 3", " ".join(rng.choices(letters, k=20))]), "old", 7) for _ in range(60)]
    rows += [("xx", "only", "word", "old", 7), ("yy", "a", None, "old", 7), ("yy", "b", "z", "old", 7)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents")
    found = divergence.source_divergence(docs).collect()
    assert sorted(map(tuple, found)) == expected(f"read_parquet('{tmp_path}/documents/*.parquet')")


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
