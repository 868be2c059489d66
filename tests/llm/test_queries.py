"""The corpus jobs over whole tables with nulls and repeated texts, against plain Python versions."""

import os
import re
import struct
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import test_decontamination
import test_merkle
import test_near_copies
import test_quality_rules
from segmentum.llm import queries
from segmentum.llm.secret_scan import BASE_RULES

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def root(data_dir):
    odd = os.path.join(data_dir, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_dir, "sf0.001")


def read(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def docs(root):
    return sorted(read(root, "documents"), key=lambda d: d["doc_id"])


@pytest.fixture(scope="module")
def encoded(docs):
    """Ids and decoded text of every document, as the tokenizers library gives them."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = [tokenizer.encode(d["text"] or "", add_special_tokens=False).ids for d in docs]
    return {d["doc_id"]: (i, tokenizer.decode(i, skip_special_tokens=False)) for d, i in zip(docs, ids)}


def by_id(frame):
    rows = frame.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def hashed(text):
    return sha256(text.encode()).hexdigest()


def test_languages_of_held_out_texts(spark, root, docs):
    got, right, labelled = by_id(queries.document_languages(spark, root)), 0, 0
    assert len(got) == len(docs)
    for d in docs:
        r = got[d["doc_id"]]
        assert r.held_out == (crc32(str(d["doc_id"]).encode()) % 5 == 0) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, d["text"] or "")))
        if r.held_out and d["lang"] is not None and r.lang_pred != "und":
            labelled, right = labelled + 1, right + (r.lang_pred == d["lang"])
    assert right >= 0.9 * labelled > 0


def test_token_files_hold_all_ids_in_order(spark, root, docs, encoded):
    got, start = by_id(queries.document_token_files(spark, root)), 0
    assert len(got) == len(docs)
    for d in docs:
        ids = [*encoded[d["doc_id"]][0], 1]
        assert tuple(got[d["doc_id"]][:4]) == (d["doc_id"], start, len(ids), crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_round_trip_equals_the_library(spark, root, docs, encoded):
    got = by_id(queries.document_round_trip(spark, root))
    assert len(got) == len(docs)
    for key, (ids, decoded) in encoded.items():
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert tuple(got[key][1:4]) == (len(ids), sha256(packed).hexdigest(), hashed(decoded))


def test_fingerprints_of_edited_texts(spark, root, docs):
    got, same = by_id(queries.document_fingerprints(spark, root)), defaultdict(set)
    assert len(got) == len(docs)
    for d, following in zip(docs, docs[1:] + docs[:1]):
        text, donor, r = d["text"] or "", following["text"] or "", got[d["doc_id"]]
        half = len(text) // 2
        edited = text[:len(text) - half] + donor[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashed(edited))
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        same[text].add(r.fingerprint)
        same[edited].add(r.edited_fingerprint)
    assert all(len(prints) == 1 for prints in same.values())


def test_quality_counts(spark, root, docs):
    got = by_id(queries.document_quality(spark, root))
    assert len(got) == len(docs)
    for d in docs:
        r, want = got[d["doc_id"]], test_quality_rules.plain_counts(d["text"])
        assert tuple(r[1:6]) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)


def test_near_copies_of_all_documents(spark, data_dir):
    smallest = os.path.join(data_dir, "sf0.001")
    want = test_near_copies.expected([(d["doc_id"], d["text"]) for d in read(smallest, "documents")], 3, 85)
    got = by_id(queries.document_near_copies(spark, smallest))
    assert {key: (r.n_shingles, r.component_id) for key, r in got.items()} == want
    assert all(r.kept == (r.component_id == key) for key, r in got.items())


def test_mix_takes_words_of_every_source(spark, root, docs):
    got, sizes = by_id(queries.source_mix(spark, root)), defaultdict(int)
    for d in docs:
        sizes[d["source"]] += len(WORD.findall(d["text"] or ""))
    assert len(got) == len(docs)
    for d in docs:
        r = got[d["doc_id"]]
        assert (r.size, r.source_size) == (len(WORD.findall(d["text"] or "")), sizes[d["source"]])
        assert 0 <= r.taken <= 3 * r.size and r.target <= 3 * r.source_size


def test_urls_follow_the_longest_rule(spark, root):
    got = {r.page_id: r for r in queries.url_verdicts(spark, root).collect()}
    pages = read(root, "pages")
    assert len(got) == len(pages)
    for page in pages:
        rest = (page["url"] or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fits = [rule for rule in queries.URL_RULES if path.startswith(rule[rule.index("/"):])
                and f".{host}".endswith("." + rule[:rule.index("/")])]
        rule, r = max(fits, key=len, default=None), got[page["page_id"]]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == queries.URL_RULES[rule] if rule else r.verdict in ("allow", "block")


def test_shards_are_near_equal_in_bytes(spark, root, docs):
    got, slots, filled = by_id(queries.document_shards(spark, root)), defaultdict(list), defaultdict(int)
    assert len(got) == len(docs)
    for d in docs:
        text, r = (d["text"] or "").encode(), got[d["doc_id"]]
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(text) + 8, crc32(text), "bytes", None)
        slots[r.shard].append(r.slot)
        filled[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {*slots} == {*range(queries.SHARDS)}
    largest = max(r["size"] for r in got.values())
    assert max(filled.values()) <= sum(filled.values()) / queries.SHARDS + 2 * largest


def test_benchmark_passages_in_documents(spark, root, docs):
    got = by_id(queries.benchmark_passages(spark, root))
    items = [(item["item_id"], item["text"]) for item in read(root, "benchmark")]
    assert len(got) == len(docs)
    for d in docs:
        n_words, hit, names = test_decontamination.brute_force(d["text"], items, 10)
        names = sorted(map(str, names))
        assert tuple(got[d["doc_id"]][1:6]) == (n_words, len(hit), len(names), hashed(",".join(names)), bool(hit))


def test_manifest_notices_changed_rows(spark, root, docs):
    def leaf(d, more=0):
        n_chars = None if d["n_chars"] is None else d["n_chars"] + more
        return hashed("".join(map(test_merkle.written, (d["doc_id"], d["source"], d["lang"], n_chars, d["text"]))))

    got = by_id(queries.dataset_manifest(spark, root))
    want = test_merkle.expected([(d["doc_id"], d["lang"], leaf(d)) for d in docs])
    assert len(got) == len(docs)
    for d in docs:
        r, (own, subroot, top, path) = got[d["doc_id"]], want[d["doc_id"]]
        assert tuple(r[1:5]) == (own, subroot, top, hashed("".join(path)))
        changed = crc32(str(d["doc_id"]).encode()) % 7 == 0 and d["n_chars"] is not None
        assert r.verified == (r.folded_root == top) == (not changed)
