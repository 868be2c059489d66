import random
import re

import pytest

from segmentum.llm import decontamination
from segmentum.llm.decontamination import SuffixAutomaton, find_leaks, remove_leaks

DOCS = "doc_id long, text string, leaks string, before int"


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(text, items, window):
    """Number of words, positions of words inside any window, and the items with such windows."""
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        item = words_of(item)
        size = min(window, len(item))
        runs = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in runs:
                hit.update(range(i, i + size))
                found.add(name)
    return len(words), hit, sorted(found - {None})


def made_up(rng, size, letters="abc"):
    return rng.choice([" ", "-", " \n"]).join(rng.choice(letters) for _ in range(size))


@pytest.mark.parametrize("shortest", [0, 3, 12])
def test_automaton_matches_brute_force(shortest):
    rng = random.Random(shortest)
    for _ in range(150):
        items = [(f"i{n % 5}", made_up(rng, rng.randint(shortest, 20))) for n in range(rng.randint(0, 7))]
        automaton = SuffixAutomaton(items, 5)
        for text in [made_up(rng, rng.randint(0, 60), "abcABCx") for _ in range(5)]:
            got = automaton.leaks(text)
            hit = {at for span in got["spans"] for at in range(span["first"], span["end"])}
            assert (got["n_words"], hit, got["items"]) == brute_force(text, items, 5)
            assert got["n_hit"] == len(hit)


def leaks(spark, docs, items, window=10):
    found = find_leaks(spark.createDataFrame([(*doc, "old", 1) for doc in docs], DOCS),
                       spark.createDataFrame(items, "item_id string, text string"), window)
    assert found.columns == ["doc_id", "text", "leaks", "before"]
    return {r.doc_id: r.leaks for r in found.collect()}


def test_odd_texts_and_many_passes(spark, monkeypatch):
    rng = random.Random(7)
    items = [(f"i{n}", made_up(rng, rng.randint(3, 90))) for n in range(12)]
    items += [(None, made_up(rng, 30)), ("empty", ""), ("null", None), ("i3", made_up(rng, 12))]
    docs = [(n, made_up(rng, rng.randint(0, 80), "abcd")) for n in range(40)]
    docs += [(100, None), (101, ""), (102, "..."), (103, "Ünï " * 30000), (104, items[2][1].upper()), (104, "a b c")]
    monkeypatch.setattr(decontamination, "MOST_WORDS", 200)  # several automata
    monkeypatch.setattr(decontamination, "PIECE", 15)  # items in several pieces
    got = leaks(spark, docs[:-1], items)
    for key, text in docs[:-1]:
        n_words, hit, found = brute_force(text, items, 10)
        assert (got[key].n_words, got[key].n_hit, got[key]["items"]) == (n_words, len(hit), found)
        assert {at for span in got[key].spans for at in range(span.first, span.end)} == hit


def test_no_items_and_no_documents(spark):
    assert leaks(spark, [(1, "one two")], [])[1].n_hit == 0
    assert leaks(spark, [], [("a", "one two")]) == {}


def test_leaks_are_cut_out_and_copied_items_go(spark):
    item = "the quick brown fox jumps over the lazy dog today"
    docs = [(1, f"Before it. {item.upper()}! After all that, nothing of it stays in this text, not one word."),
            (2, item), (3, "clean, and kept as it is"), (4, None)]
    kept = remove_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                        spark.createDataFrame([("a", item)], "item_id string, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {
        1: "Before it. After all that, nothing of it stays in this text, not one word.",
        3: "clean, and kept as it is", 4: None}
