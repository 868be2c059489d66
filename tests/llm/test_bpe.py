import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from segmentum.llm import bpe
from segmentum.llm.words import tokenizer_definition


@pytest.fixture(scope="module")
def definition():
    return tokenizer_definition()


def odd_texts():
    rng = random.Random(7)
    letters = "aaaabcdeinorst'sST 09-_.!?<>/w|é日ñÅΣßİ́ \x1c\x85\t\n"
    parts = ["'ll", "'re", "<|endoftext|>", "<|startoftext|>", "</w>", "  "]
    texts = ["".join(rng.choice([*letters, rng.choice(parts)]) for _ in range(rng.randint(1, 80))) for _ in range(3000)]
    return texts + ["", "a" * 4000, "ab" * 3000, "!" * 2000, "\n\n", "é É", "a</w>b </w>"]


def test_ids_and_decoded_text_equal_the_library(definition):
    library, codec, back = Tokenizer.from_str(definition), bpe.Encoder(definition), bpe.Decoder(definition)
    names = sorted(library.get_vocab())
    rng = random.Random(8)
    texts = odd_texts() + ["".join(rng.choices(names, k=3)).replace("</w>", "") for _ in range(3000)]
    got = codec.encode(texts)
    for text, ids, want in zip(texts, got, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, "<u4").tolist() == want.ids, text
        assert back.decode(ids) == library.decode(want.ids, skip_special_tokens=False)


def test_some_proposals_fail_and_every_failure_is_noticed(definition):
    tokens = bpe.Encoder(definition).tokens
    rng = random.Random(9)
    words = ["".join(rng.choices("aeinorsth", k=rng.randint(2, 12))) + bpe.END for _ in range(4000)]
    proposed, exact = [tokens.proposed(w) for w in words], [tokens.merged(w) for w in words]
    assert any(p != e for p, e in zip(proposed, exact))
    assert tokens.encode(words) == exact


def test_columns(spark, definition):
    rows = [(1, None, 5), (2, "", 5), (2, "Hello, World", 5), (2, "Hello, World", 5), (3, "one two " * 30000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = sorted(bpe.round_trip(docs, definition).collect())
    assert [len(r.ids) // 4 for r in got] == [0, 0, 3, 3, 60000]
    assert got[2].decoded == "hello</w> ,</w> world</w>" and got[0].decoded == ""
    encode = bpe.encode_udf(spark, definition)
    assert sorted(bytes(r[0]) for r in docs.select(encode("text")).collect()) == sorted(bytes(r.ids) for r in got)
    assert docs.limit(0).select(encode("text")).count() == 0
