import random
import re

import pytest

from segmentum.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    """The same counts, word by word and window by window."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def prose(rng, count):
    """Made-up words, as varied as in prose."""
    syllables = ["an", "be", "co", "di", "er", "fa", "go", "hi", "in", "ka", "lo", "mu", "no", "or", "pe", "th"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count))


def test_counts_match_a_plain_version(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a b\x85c d", "é日 😀\n\né日 😀\n # *\n", "x " * 40, "a b c d e a b c d e f"]
    texts += ["".join(rng.choice("ab #\n\r") for _ in range(rng.randint(0, 120))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "n_words long, text string")
    verdict = quality_rules.quality_udf(spark)
    got = {r.n_words: r.v for r in docs.select("n_words", verdict("text").alias("v")).collect()}
    for i, text in enumerate(texts):
        want = plain_counts(text)
        assert tuple(got[i])[:5] == want, text
        assert got[i].base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (got[i].base_failed and got[i].kept)


@pytest.mark.parametrize("count", [12, 80, 400, 2000, 12000])
def test_prose_is_kept_at_every_length(count):
    assert quality_rules.judge(prose(random.Random(count), count))[-1]


def test_bands_reject_repetition_and_noise():
    rng = random.Random(6)
    padded = "".join(f"{i} !!!!!!!!!!!!!!!!!!!!!!!!!!!!!!!!!!! " for i in range(200))
    half = prose(rng, 3000) + " " + padded * 3
    for text in (padded, half):
        assert not quality_rules.within_bands(text.encode())
    assert quality_rules.ratio(rng.randbytes(9000)) < 1.2 and not quality_rules.within_bands(rng.randbytes(9000))


def test_filler_counts_at_either_end():
    text = prose(random.Random(7), 2000).encode()[:4096]
    filler = b"=" * 2500
    assert quality_rules.within_bands(text)
    assert not quality_rules.within_bands(filler + text)
    assert not quality_rules.within_bands(text + filler)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "text string")
    assert empty.where(quality_rules.quality_udf(spark)("text")["kept"]).count() == 0


def test_some_texts_fail_by_their_ratio_alone():
    rng = random.Random(8)
    marked = " ".join(f"{word}{rng.choice(['$$$', '%%%', '&&&'])}" for word in prose(rng, 400).split())
    scraps = "\n".join(f"{word}. |" for word in prose(rng, 400).split())
    for text in (marked, scraps):
        assert quality_rules.judge(text)[-2:] == (False, False)


def test_bands_tell_labelled_texts_apart(spark, data_dir):
    verdict = quality_rules.quality_udf(spark)("text").alias("v")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").where("quality is not null")
    rows = (spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").join(labels, "doc_id")
            .select("quality", verdict).where("not v.base_failed").collect())
    kept = {quality: [r.v.kept for r in rows if r.quality == quality] for quality in (0, 1)}
    assert sum(kept[1]) >= 0.99 * len(kept[1]) and sum(kept[0]) <= 0.7 * len(kept[0])
