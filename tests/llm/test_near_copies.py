import random
import re

import numpy as np
import pytest

from segmentum.llm import graphs, near_copies

SCHEMA = "doc_id long, text string, part string"


def shingles(text, size):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def expected(rows, size, percent):
    """Components over all pairs of full sets."""
    sets = {key: shingles(text, size) for key, text in rows}
    home = {key: key for key in sets}

    def top(key):
        while home[key] != key:
            key = home[key]
        return key

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                home[high] = low
    return {key: (len(sets[key]), top(key)) for key in sets}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(900)]
    texts = [None, "", " \n", "one", "One", "one two", "ONE\ttwo", "é É", "É É"]
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.randint(40, 300))
        texts += [edited(rng, words, rng.randint(0, len(words) // 25)) for _ in range(rng.randint(1, 25))]
    passage = rng.choices(vocabulary, k=60)
    texts += [" ".join(passage + rng.choices(vocabulary, k=60)) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("size, percent, limit", [(3, 85, 500), (5, 80, 500), (3, 85, 12)])
def test_components_match_all_pairs(spark, rows, monkeypatch, size, percent, limit):
    monkeypatch.setattr(near_copies, "NODE_LIMIT", limit)
    docs = spark.createDataFrame([(key, text, "x") for key, text in rows], SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs, size, percent).collect()}
    want = expected(rows, size, percent)
    wrong = [key for key in want if got[key] != want[key]]
    # Small nodes force deep branching, where a rare pair may be missed.
    assert len(got) == len(want) and len(wrong) <= (0 if limit == 500 else len(want) // 50)


def test_one_document_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame([(key, text, "x") for key, text in rows], SCHEMA)
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(
        key for key, (_, first) in expected(rows, 5, 80).items() if key == first)


def test_copies_closer_to_the_original_than_to_each_other(spark):
    """3,000 copies of one text: 0.86 alike to it or more, and mostly below 0.80 among themselves."""
    rng = random.Random(14)
    words = [f"w{i}" for i in range(240)]
    texts = [" ".join(words)]
    for copy in range(3000):
        changed = list(words)
        for place in rng.sample(range(2, 238, 5), 6):
            changed[place] = f"new{copy}x{place}"
        texts.append(" ".join(changed))
    original = shingles(texts[0], 3)
    assert all(100 * len(original & s) >= 85 * len(original | s) for s in (shingles(t, 3) for t in texts[1:]))
    docs = spark.createDataFrame([(7 * i % 3001, text, "x") for i, text in enumerate(texts, 1)], SCHEMA)
    assert {r.component_id for r in near_copies.near_copies(docs, 3, 85).collect()} == {0}


@pytest.mark.parametrize("hubs", [0, 2])
def test_large_groups_are_compared_in_full(spark, monkeypatch, hubs):
    """Numbers are linked if they differ by 7: every link counts, and most cross the blocks."""
    monkeypatch.setattr(near_copies, "NODE_LIMIT", 20)
    monkeypatch.setattr(near_copies, "HUBS", hubs)
    groups = spark.createDataFrame([(part, 1000 * part + i) for part in (1, 2) for i in range(150)],
                                   "part long, key long")
    values = groups.select("key", groups["key"].alias("number"))

    def linked(numbers):
        return np.abs(np.subtract.outer(numbers, numbers)) == 7

    links = near_copies.links_in_large_groups(groups, values, "number", linked)
    found = {r.node: r.component for r in graphs.connected_components(links).collect()}
    assert found == {1000 * part + i: 1000 * part + i % 7 for part in (1, 2) for i in range(150)}


def test_no_documents_and_no_links(spark):
    assert near_copies.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(1, "a b c", None), (2, "d e f", None)], SCHEMA)
    assert sorted(map(tuple, near_copies.near_copies(docs).collect())) == [(1, 1, 1), (2, 1, 2)]


def test_connected_components(spark):
    rng = np.random.default_rng(13)
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    order = rng.permutation(len(chain))
    edges = spark.createDataFrame([chain[i] for i in order], "a long, b long")
    got = dict(graphs.connected_components(edges).collect())
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}}
