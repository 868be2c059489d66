import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_decision_takes_effect(spark, tmp_path):
    """The password in these texts is made up."""
    rng = random.Random(14)
    texts = [" ".join(f"{rng.choice('bcdfglmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.randrange(99)}"
                      for _ in range(120)) for _ in range(30)]
    texts += [texts[0], texts[1] + " end", "too short", "again and again " * 50, None,
              texts[2][::-1] + " password=hunter2hunter2"]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.dtypes == spark.createDataFrame([], SCHEMA).dtypes
        kept.append(docs.collect())
    assert {r.doc_id for r in kept[0]} == {*range(32), 35}
    assert {r.doc_id for r in kept[1]} == {*range(30), 35}
    secret = next(r for r in kept[2] if r.doc_id == 35)
    assert secret.text.endswith(" [SECRET]") and secret.n_chars == len(secret.text)
    final = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in final) == sorted(r.doc_id for r in kept[3])
    assert all(len(r.ids) == 4 * r.n_tokens > 0 for r in final)
