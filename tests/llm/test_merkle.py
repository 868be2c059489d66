import random
from hashlib import sha256
from itertools import groupby

from pyspark.sql import functions as F

from segmentum.llm import merkle

SCHEMA = "doc_id long, lang string, text string, root string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root and, for every leaf, its siblings from bottom to top."""
    paths, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for run in runs:
            for own, other in (run, run[::-1]) if len(run) == 2 else ():
                for leaf in own[1]:
                    paths[leaf].append(other[0])
        nodes = [(digest(*(d for d, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], paths


def expected(rows):
    rows = sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), r[0]))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[1])]
    low = [tree([leaf for *_, leaf in group]) for group in groups]
    root, tops = tree([subroot for subroot, _ in low])
    return {row[0]: (row[2], subroot, root, path + top) for group, (subroot, paths), top in zip(groups, low, tops)
            for row, path in zip(group, paths)}


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def proven(spark, rows):
    docs = spark.createDataFrame([(*row, "old") for row in rows], SCHEMA).repartition(5)
    leaves = docs.withColumn("leaf", merkle.leaf_digest("doc_id", "lang", "text"))
    return merkle.with_proofs(leaves, "lang", "doc_id")


def test_roots_and_proofs_match_trees_built_by_hand(spark, monkeypatch):
    monkeypatch.setattr(merkle, "SPAN", 2)  # several blocks per tree
    rng = random.Random(4)
    rows = [(i * 3, rng.choice(["en", "en", "en", "de", None]), rng.choice(["", None, "ä b", "x" * 500]))
            for i in range(150)] + [(1000, "fr", "alone"), (1001, "", "no language name")]
    want = expected([(i, lang, digest(written(i), written(lang), written(text))) for i, lang, text in rows])
    got = proven(spark, rows).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, [s.digest.hex() for s in r.proof if s.digest]) for r in got} == want
    assert len(got) == len(rows) and all(r.folded == r.root for r in got)


def test_a_changed_row_leads_to_another_root(spark):
    rows = [(i, "en", f"text {i}") for i in range(9)]
    changed = merkle.leaf_digest("doc_id", "lang", F.concat("text", F.lit("!")))
    got = proven(spark, rows).withColumn("folded", merkle.fold(changed, F.col("proof"))).collect()
    assert len(got) == 9 and all(r.folded != r.root for r in got)


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    only = proven(spark, [(5, None, None)]).first()
    assert only.leaf == only.subroot == only.root and only.proof == []
    assert proven(spark, []).count() == 0


def test_repeated_rows_and_null_keys_keep_valid_proofs(spark):
    rows = [(1, "en", "a"), (1, "en", "a"), (1, "en", "b"), (None, "en", "c"), (None, None, None)]
    got = proven(spark, rows).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    assert len(got) == len(rows) and all(r.folded == r.root for r in got)
