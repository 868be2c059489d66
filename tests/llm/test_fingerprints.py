import hashlib
import random
import statistics

from segmentum.llm import fingerprints

SCHEMA = "doc_id long, text string, part string"


def compared(spark, rows):
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(3)
    return {r.doc_id: r for r in fingerprints.compare_neighbours(table).collect()}


def test_edited_texts_and_likeness(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abdeinorst") for _ in range(rng.randint(2, 8))) for _ in range(4000)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(30, 300))) for _ in range(120)]
    texts[50] = texts[51]
    texts[60], texts[61], texts[62], texts[63] = None, "", "é", "日本 語"
    rows = [(3 * i, t) for i, t in enumerate(texts)]
    got = compared(spark, rows)
    assert len(got) == len(rows)
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert got[3 * i].n_chars == len(text)
        assert got[3 * i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[150].fingerprint == got[153].fingerprint and got[150].near_next == 1.0
    plain = [got[3 * i] for i in range(50)]
    assert 0.25 < statistics.mean(r.near_edited for r in plain) < 0.45
    assert statistics.mean(r.near_next for r in plain) < 0.1


def weighted_jaccard(a, b):
    terms = {*a, *b}
    return (sum(min(a.get(t, 0), b.get(t, 0)) for t in terms)
            / sum(max(a.get(t, 0), b.get(t, 0)) for t in terms))


def test_collision_rate_is_the_weighted_jaccard_similarity(spark):
    """Many pairs of the same weights over different phrases: the mean likeness is their similarity."""
    one, two = {0: 5, 1: 1, 2: 2, 3: 1}, {0: 2, 1: 3, 2: 2, 4: 1}
    text = lambda pair, weights: ". ".join(f"p{pair}q{t}" for t, n in weights.items() for _ in range(n)) + "."
    rows = [(2 * pair + side, text(pair, weights)) for pair in range(400) for side, weights in enumerate((one, two))]
    got = compared(spark, rows)
    mean = statistics.mean(got[2 * pair].near_next for pair in range(400))
    assert abs(mean - weighted_jaccard(one, two)) < 0.02


def test_a_small_change_leaves_texts_alike_in_any_language(spark):
    texts = ["今天天气很好我们去公园散步。孩子们在草地上放风筝。晚上大家一起回家吃饭。",
             "мы вчера долго гуляли по старому городу", "πήγαμε χθες το πρωί στην παλιά αγορά μαζί",
             "วันนี้อากาศดีเราไปเดินเล่นที่สวนสาธารณะ", "".join(f"{i * i:x}" for i in range(100, 200))]
    rows = [(2 * i + side, text[:9] + "xy"[side] + text[10:]) for i, text in enumerate(texts) for side in (0, 1)]
    got = compared(spark, rows)
    for i in range(len(texts)):
        assert got[2 * i].near_next > 0.4 and got[2 * i].near_edited > 0, texts[i]
        assert got[2 * i + 1].near_next < 0.2


def test_few_rows(spark):
    assert compared(spark, []) == {}
    row = compared(spark, [(5, "a b. c d")])[5]
    assert row.n_chars == 8 and row.edited_sha256 == hashlib.sha256(b"a b.a b.").hexdigest()
    twice = fingerprints.compare_neighbours(spark.createDataFrame([(1, "a", "x"), (1, "a", "x")], SCHEMA))
    assert twice.count() == 2
