import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmentum.llm import language_id


def made_up(rng, syllables, count):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    """Three made-up languages that differ in their syllables."""
    rng = random.Random(11)
    kinds = {"aa": ["the", "ing", "on", "wh"], "bb": ["der", "ung", "ich", "ü"], "cc": ["eau", "on", "ité", "qu"]}
    return [(made_up(rng, s, rng.randint(3, 200)), name) for name, s in kinds.items() for _ in range(120)]


def test_gradients_match_differences():
    """Change single weights a little and compare the change of the loss with the gradient."""
    network = language_id.Network(["a", "b", "c"], seed=2)
    rng = np.random.default_rng(3)
    data = rng.integers(97, 123, (9, 5))
    data[6:, 0] = 0
    language = np.array([0, 1, 2, 1, 0])

    def loss():
        chance = network.label(data)[:, language, np.arange(5)]
        return -np.log(chance.astype(float))[data > 0].mean()

    for values, gradient in zip(network.parameters(), network.step(data, language)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept = values[at]
        values[at] = kept + 0.01
        high = loss()
        values[at] = kept - 0.01
        low = loss()
        values[at] = kept
        assert (high - low) / 0.02 == pytest.approx(gradient[at], rel=0.03, abs=1e-4)


def test_held_out_texts(spark, texts):
    docs = spark.createDataFrame([(i, t, name, "x") for i, (t, name) in enumerate(texts)],
                                 "doc_id long, text string, lang string, score string")
    held = language_id.held_out(F.col("doc_id"))
    network = language_id.train_network(language_id.training_sample(docs.where(~held)))
    label = language_id.language_udf(docs, network)
    got = docs.where(held).select("lang", label("text").alias("found")).collect()
    assert len(got) > 40 and sum(r.lang == r.found.lang for r in got) >= 0.97 * len(got)
    assert all(0 <= r.found.score <= 1 for r in got)

    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? 34"), (4, "ungich" * 30000), (5, "é")],
                                "doc_id long, text string")
    found = {r.doc_id: r.f for r in odd.select("doc_id", label("text").alias("f")).collect()}
    assert [found[i].lang for i in (1, 2, 3)] == ["und"] * 3 and found[1].score == 0
    assert found[4].lang == "bb" and found[5].lang in ("aa", "bb", "cc")


def test_sample_is_bounded_and_nothing_to_learn_is_unknown(spark, texts, monkeypatch):
    monkeypatch.setattr(language_id, "TEXTS_PER_LANGUAGE", 30)
    docs = spark.createDataFrame([(i, t, name) for i, (t, name) in enumerate(texts)],
                                 "doc_id long, text string, lang string")
    sample = language_id.training_sample(docs)
    assert sample == language_id.training_sample(docs.repartition(7))
    assert all(15 <= sum(name == lang for _, name in sample) <= 30 for lang in ("aa", "bb", "cc"))
    none = docs.withColumn("lang", F.lit(None).cast("string"))
    label = language_id.language_udf(none, language_id.train_network(language_id.training_sample(none)))
    assert {r.f.lang for r in none.select(label("text").alias("f")).collect()} == {"und"}
