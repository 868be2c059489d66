"""Finding and removing passages of benchmark items in training texts.

All items go into one generalised suffix automaton, which knows every run of words in them.
A text streams through it; at each word the automaton tells how long the longest run ending
there is that occurs in some item. Runs as long as a window are leaks. Words that never stand
side by side in any item cannot be part of one, so only the stretches between them are
streamed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum.llm.tables import stored
from segmentum.llm.terms import ALPHANUMERIC, word_slices
from segmentum.runtime import ship_package

# Words of items in one automaton, some 100 MB; more items take one more pass over the texts each.
MOST_WORDS = 100_000
# Words of an item that stay together; longer items are cut into overlapping pieces.
PIECE = 1000
# Size of the table of neighbouring words, in bits.
PAIR_BITS = 22

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_LEAKS = ("struct<n_words: long, n_hit: long, longest: int, items: array<string>, "
          "spans: array<struct<first: long, end: long>>>")


class SuffixAutomaton:
    """Every run of words in the items. A state stands for runs that end at the same places.

    ``window`` words in a row are a leak, or a whole item that has fewer.
    """

    def __init__(self, items: Iterable[tuple[str | None, str]], window: int) -> None:
        self.window = self.shortest = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.length, self.suffix = [0], [-1]
        self.ends: dict[int, set[str | None]] = defaultdict(set)
        self.whole: dict[int, set[str | None]] = defaultdict(set)
        self.pairs = np.zeros(1 << PAIR_BITS, bool)
        for name, text in items:
            words = [self.words.setdefault(word, len(self.words))
                     for part in word_slices(text, ALPHANUMERIC) for word in part]
            state = 0
            for word in words:
                state = self._extended(state, word)
                self.ends[state].add(name)
            if 0 < len(words) < window:
                self.whole[state].add(name)
                self.shortest = min(self.shortest, len(words))
            self.pairs[self._pair(np.array(words, np.int64))] = True
        self.longer = defaultdict(list)
        for state, suffix in enumerate(self.suffix):
            self.longer[suffix].append(state)
        self.known: dict[int, set[str | None]] = {}

    @staticmethod
    def _pair(words: np.ndarray) -> np.ndarray:
        return (words[:-1] * 0x9E3779B1 + words[1:]) & ((1 << PAIR_BITS) - 1)

    def _state(self, length: int, suffix: int, following: dict[int, int]) -> int:
        self.length.append(length), self.suffix.append(suffix), self.next.append(following)
        return len(self.next) - 1

    def _reached(self, state: int, word: int) -> int:
        """The state for a run of ``state`` plus ``word``, apart from longer runs with the same step."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        own = self._state(self.length[state] + 1, self.suffix[target], dict(self.next[target]))
        self.suffix[target] = own
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = own
            state = self.suffix[state]
        return own

    def _extended(self, state: int, word: int) -> int:
        if word in self.next[state]:
            return self._reached(state, word)
        new = self._state(self.length[state] + 1, 0, {})
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.suffix[state]
        if state >= 0:
            self.suffix[new] = self._reached(state, word)
        return new

    def items_with(self, state: int) -> set[str | None]:
        """The items in which the runs of a state occur."""
        if state not in self.known:
            found, open_states = set(), [state]
            while open_states:
                one = open_states.pop()
                found |= self.ends.get(one, set())
                open_states += self.longer.get(one, [])
            self.known[state] = found
        return self.known[state]

    def _stretches(self, words: np.ndarray) -> Iterable[tuple[int, int]]:
        """Where the text has enough words in a row that all follow each other somewhere in the items."""
        inside, more = words >= 0, 0
        if self.shortest > 1:
            inside, more = inside[:-1] & inside[1:] & self.pairs[self._pair(words)], 1
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2] + more
        long = ends - starts >= self.shortest
        return zip(starts[long].tolist(), ends[long].tolist())

    def leaks(self, text: str | None, before: dict | None = None) -> dict:
        """What the text shares with the items, on top of what was found ``before``."""
        parts = [np.fromiter(map(self.words.get, part, repeat(-1)), np.int64, len(part))
                 for part in word_slices(text, ALPHANUMERIC)]
        words = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        hit, items, longest = np.zeros(len(words), bool), set(), 0
        for span in before["spans"] if before else ():
            hit[span["first"]:span["end"]] = True
        for start, end in self._stretches(words):
            state = length = 0
            for at, word in enumerate(words[start:end].tolist(), start + 1):
                while word not in self.next[state]:
                    state = self.suffix[state]
                    length = self.length[state]
                state, length = self.next[state][word], length + 1
                longest = max(longest, length)
                window = state
                if length >= self.window:
                    while self.length[self.suffix[window]] >= self.window:
                        window = self.suffix[window]
                    hit[at - self.window:at] = True
                    items |= self.items_with(window)
                while self.whole and window > 0:
                    if window in self.whole and self.length[window] <= length:
                        hit[at - self.length[window]:at] = True
                        items |= self.whole[window]
                    window = self.suffix[window]
        edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist()
        return {"n_words": len(words), "n_hit": int(hit.sum()),
                "longest": max(longest, before["longest"] if before else 0),
                "items": sorted((items - {None}).union(before["items"] if before else ())),
                "spans": [{"first": first, "end": end} for first, end in zip(edges[::2], edges[1::2])]}


def _pieces(items: DataFrame, window: int, key: str, text: str) -> DataFrame:
    """``item`` and ``text`` of pieces of at most PIECE words and a window; no window is cut."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = F.split(F.translate(text, upper, lower), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = items.select(F.col(key).cast("string").alias("item"), F.filter(split, lambda w: w != "").alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)), F.lit(PIECE))
    return (words.where(F.size("words") > 0).withColumn("start", F.explode(starts))
            .select("item", "start", F.slice("words", F.col("start") + 1, PIECE + window - 1).alias("words"))
            .select("item", "start", F.size("words").alias("n"), F.array_join("words", " ").alias("text")))


def _leaks_udf(spark: SparkSession, automaton: SuffixAutomaton):
    """A function from texts and what was found in them before to all their leaks."""
    shared = spark.sparkContext.broadcast(automaton)

    def leaks(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = [shared.value.leaks(t.as_py(), b.as_py()) for t, b in zip(texts, before)]
        return pa.array(rows, before.type)

    leaks.__annotations__ = {"texts": pa.Array, "before": pa.Array, "return": pa.Array}
    return F.arrow_udf(leaks, _LEAKS).asNondeterministic()  # else Spark may run it once per field


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with a column ``leaks``: which words of each text occur in benchmark items.

    Words are runs of letters and digits, A-Z taken as a-z. A leak is a run of ``window``
    words that some item has too, or a whole shorter item. ``leaks`` has the number of words,
    of words inside leaks, the longest shared run seen (shorter ones in passing may be
    skipped), the sorted ids of the items (those without id are left out) and the leaks as
    word positions, end exclusive, overlapping ones joined. A text without words has none.
    A column ``leaks`` in ``docs`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    pieces = stored(_pieces(items, window, item_key, item_text), "benchmark_pieces")
    parts = 1 + (pieces.agg(F.sum("n")).first()[0] or 0) // MOST_WORDS
    part = F.pmod(F.xxhash64("item", "start"), F.lit(parts))
    found = docs.withColumn("leaks", F.lit(None).cast(_LEAKS))
    for number in range(parts):
        some = pieces.where(part == number).select("item", "text").collect()
        leaks = _leaks_udf(spark, SuffixAutomaton([tuple(row) for row in some], window))
        found = found.withColumn("leaks", leaks(F.col(text), F.col("leaks")))
        if number < parts - 1:
            found = stored(found, "benchmark_leaks")
    return found


def without_words(text: str, spans: list[dict]) -> str:
    """``text`` without the words of ``spans`` and what follows each of them up to the next word."""
    starts = [word.start() for word in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at:starts[span["first"]]])
        at = starts[span["end"]]
    return "".join(kept) + text[at:]


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = 10, most_covered: float = 0.5,
                 text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without passages of benchmark items.

    Texts of which leaks cover more than ``most_covered`` of the words go altogether; from the
    others the leaks are cut out. Texts without leaks stay as they are, null included.
    """
    found = find_leaks(docs, items, window, text, item_key, item_text)

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([t.as_py() if not len(s) else without_words(t.as_py(), s.as_py())
                         for t, s in zip(texts, spans)], pa.string())

    cut.__annotations__ = {"texts": pa.Array, "spans": pa.Array, "return": pa.Array}
    clean = F.arrow_udf(cut, "string")(F.col(text), F.col("leaks.spans"))
    return (found.where(F.col("leaks.n_hit") <= most_covered * F.col("leaks.n_words"))
            .withColumn(text, clean).select(*docs.drop("leaks").columns))
