import io
import random

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from segmentum.llm import token_files
from segmentum.llm.words import tokenizer_definition


def packed(documents):
    file = io.BytesIO()
    writer = token_files.TokenFileWriter(file)
    for key, ids in documents:
        writer.add(key, ids)
    writer.finish()
    return file


def test_single_documents_and_plain_unpacking():
    documents = [(-5, b""), (3, b"\1\0\0\0" * 9), (3, b"\2\0\0\0"), (2**40, bytes(range(256)) * 4)]
    data = packed(documents).getvalue()
    file = token_files.TokenFile(io.BytesIO(data))
    assert file.keys.tolist() == [-5, 3, 3, 2**40]
    assert [file.ids(i) for i in range(4)] == [ids for _, ids in documents]
    assert file.find(3) == [documents[1][1], documents[2][1]] and file.find(4) == []
    with zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True) as reader:
        assert reader.read() == b"".join(ids for _, ids in documents)


def test_damage_is_noticed():
    """One byte is changed on purpose, and one file is cut off."""
    data = bytearray(packed([(1, bytes(range(200)))]).getvalue())
    data[40] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        token_files.TokenFile(io.BytesIO(data)).ids(0)
    with pytest.raises(ValueError):
        token_files.TokenFile(io.BytesIO(data[:-3]))


def test_written_files_return_all_documents_in_order(spark, tmp_path):
    rng = random.Random(10)
    rows = [(rng.randrange(10**6) * 7, " ".join(rng.choices(["one", "Two,", "é", "<|endoftext|>"], k=rng.randint(0, 60))), "x")
            for _ in range(500)]
    rows += [(3, None, None), (4, "", "y"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(4)
    definition = tokenizer_definition()
    files = token_files.write_token_files(docs, f"file://{tmp_path}/tokens", definition, end_id=1)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted(r[0] for r in rows)
    assert [r.start for r in got] == np.cumsum([0] + [len(r.ids) // 4 for r in got])[:-1].tolist()
    library = Tokenizer.from_str(definition)
    want = sorted((key, library.encode(text or "", add_special_tokens=False).ids + [1]) for key, text, _ in rows)
    assert sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want
    assert sum(r.n_docs for r in files.collect()) == len(rows)


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = token_files.write_token_files(docs, f"file://{tmp_path}/none", tokenizer_definition(), end_id=1)
    assert token_files.read_token_files(files).count() == 0
