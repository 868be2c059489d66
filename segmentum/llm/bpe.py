"""BPE encoding and decoding: speculate and verify.

Greedy longest match proposes the tokens of every new word. A proposal is right if no
merge would ever have crossed the border between two neighbours, and that depends on
the two tokens alone: all borders are checked at once in numpy. Only words with a
failing border go through the merges one by one.

The tokenizers library supplies what comes before the merges (special tokens,
normalising and splitting into words) for all but plain Latin words.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from segmentum.llm.words import PLAIN, SLICE, WordEncoder, byte_names
from segmentum.runtime import ship_package

# Marks the end of a word inside token texts; it cannot occur in them otherwise.
END = "\n"
NEVER = 1 << 30
# Words up to this length are merged side by side in numpy, longer ones singly.
SHORT = 40


class WordTokens:
    """The merges of a BPE vocabulary as tables over token ids."""

    def __init__(self, model: dict):
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        made = {vocab[a + b]: (vocab[a], vocab[b]) for a, b in merges}
        self.size = max(vocab.values()) + 1
        self.text = [""] * self.size
        for token, i in vocab.items():
            if i not in made:
                last = suffix and token != suffix and token.endswith(suffix)
                self.text[i] = token.removesuffix(suffix) + END if last else token
        # When a token is made: the rank of its merge, or -1 for single characters.
        self.born = np.full(self.size, -1)
        self.parts = np.full((self.size, 2), -1)
        self.merge_of = {}
        for rank, (token, (a, b)) in enumerate(made.items()):
            self.text[token] = self.text[a] + self.text[b]
            self.born[token], self.parts[token] = rank, (a, b)
            self.merge_of[a, b] = (rank, token)
        pairs = np.array(list(self.merge_of), np.int64).reshape(-1, 2)
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(order, NEVER)

        tokens = np.array(list(made), np.int64)
        a, b = self.parts[tokens].T
        sound = ((self.born[a] < self.born[tokens]) & (self.born[b] < self.born[tokens])
                 & ~self.crossed(a, b, self.born[tokens]))
        good = np.ones(self.size, bool)
        for token, left, right, fine in zip(tokens, a, b, sound):
            good[token] = fine and good[left] and good[right]
        # Tokens that the merges make of their own text; greedy match proposes only these.
        self.by_text = {text: i for i, text in enumerate(self.text) if text and good[i]}
        self.beginnings = {text[:i] for text in self.by_text for i in range(1, len(text) + 1)}
        self.made_by_rank = np.array(list(made), np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of two tokens, NEVER if there is none."""
        keys = left * self.size + right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def crossed(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether a merge before rank ``until`` joins the end of ``left`` to the start of ``right``.

        Tokens at the border are taken from the whole token down to its last (first)
        character. Two of them merge if their merge comes before either is used up in its
        own token; of equal merges the leftmost comes first.
        """
        found = np.zeros(len(left), bool)
        until = np.broadcast_to(until, len(left))
        x, x_used = left.copy(), until.copy()
        while (x >= 0).any():
            y, y_used = right.copy(), until.copy()
            while (y >= 0).any():
                rank = np.where((x >= 0) & (y >= 0), self.rank(x, y), NEVER)
                found |= (rank < x_used) & (rank <= y_used)
                y_used, y = np.where(y >= 0, self.born[y], 0), np.where(y >= 0, self.parts[y, 0], -1)
            x_used, x = np.where(x >= 0, self.born[x], 0), np.where(x >= 0, self.parts[x, 1], -1)
        return found

    def proposed(self, word: str) -> list[int]:
        """Longest known tokens from left to right."""
        tokens, at, end = [], 0, len(word)
        while at < end:
            token, to, after = None, at + 1, at
            while to <= end and word[at:to] in self.beginnings:
                if to != end - 1 and (longer := self.by_text.get(word[at:to])) is not None:
                    token, after = longer, to
                to += 1
            if token is None:
                raise ValueError(f"the vocabulary lacks {word[at]!r}")
            tokens.append(token)
            at = after
        return tokens

    def merged(self, word: str) -> list[int]:
        """Apply the merges to one word: the lowest rank first, the leftmost of equals."""
        tokens: list[int | None] = [self.by_text[t] for t in (*word[:-2], word[-2:])]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        heap: list = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(tokens):
                pair = (tokens[i], tokens[after[i]])
                if pair in self.merge_of:
                    heapq.heappush(heap, (self.merge_of[pair][0], i, pair))

        for i in range(len(tokens)):
            offer(i)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= len(tokens) or (tokens[i], tokens[j]) != pair:
                continue
            tokens[i], tokens[j] = self.merge_of[pair][1], None
            after[i] = after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [token for token in tokens if token is not None]

    def merged_together(self, words: list[str]) -> list[list[int]]:
        """The same for many short words, one merge of each at a time."""
        width = max(map(len, words))
        tokens = np.full((len(words), width), -1)
        for row, word in zip(tokens, words):
            row[:len(word) - 1] = [self.by_text[t] for t in (*word[:-2], word[-2:])]

        def ranks_of(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.where((left >= 0) & (right >= 0), self.rank(left, right), NEVER)

        ranks = np.full(tokens.shape, NEVER)
        ranks[:, :-1] = ranks_of(tokens[:, :-1], tokens[:, 1:])
        rows, columns = np.flatnonzero(ranks.min(axis=1) < NEVER), np.arange(width)
        while len(rows):
            own, rank, every = tokens[rows], ranks[rows], np.arange(len(rows))
            at = rank.argmin(axis=1)
            merged = self.made_by_rank[rank[every, at]]
            for part, empty in ((own, -1), (rank, NEVER)):
                part[:, :-1] = np.where(columns[:-1] > at[:, None], part[:, 1:], part[:, :-1])
                part[:, -1] = empty
            own[every, at] = merged
            rank[every, at] = ranks_of(merged, own[every, np.minimum(at + 1, width - 1)])
            inner = np.flatnonzero(at > 0)
            rank[inner, at[inner] - 1] = ranks_of(own[inner, at[inner] - 1], merged[inner])
            tokens[rows], ranks[rows] = own, rank
            rows = rows[rank.min(axis=1) < NEVER]
        return [row[row >= 0].tolist() for row in tokens]

    def encode(self, words: list[str]) -> list[list[int]]:
        """Token ids of every word (its end marked by END)."""
        found = [self.proposed(word) for word in words]
        owner = np.repeat(np.arange(len(found)), [len(tokens) for tokens in found])
        flat = np.array([token for tokens in found for token in tokens], np.int64)
        borders = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[borders] * self.size + flat[borders + 1], return_inverse=True)
        wrong = self.crossed(pairs // self.size, pairs % self.size)[which]
        failing = np.unique(owner[borders[wrong]]).tolist()
        short = [i for i in failing if len(words[i]) <= SHORT]
        found_again = zip(short, self.merged_together([words[i] for i in short])) if short else ()
        for i, tokens in (*found_again, *((i, self.merged(words[i])) for i in failing if len(words[i]) > SHORT)):
            found[i] = tokens
        return found


class Encoder(WordEncoder):
    """Encodes texts as the tokenizers library does with one of its files.

    For BPE vocabularies with an end-of-word mark whose words never span white space.
    """

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        if spec["model"]["type"] != "BPE" or not spec["model"]["end_of_word_suffix"] or spec["decoder"]:
            raise ValueError("a BPE vocabulary with an end-of-word suffix and no decoder is needed")
        # The library only normalises and splits; without the vocabulary it takes little memory.
        library = Tokenizer.from_str(json.dumps(spec | {
            "model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None}))
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.tokens = WordTokens(spec["model"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.borders = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def encode_words(self, words: list[str]) -> list[bytes]:
        plans = [self.planned(word) for word in words]
        distinct = list(dict.fromkeys(w for plan in plans for w in plan if isinstance(w, str)))
        ids = dict(zip(distinct, self.tokens.encode(distinct)))
        return [np.array([i for w in plan for i in (ids[w] if isinstance(w, str) else [w])], "<u4").tobytes()
                for plan in plans]

    def planned(self, text: str) -> list[str | int]:
        """Words in the vocabulary's alphabet, and ids of special tokens, for a text without white space."""
        if PLAIN.fullmatch(text):
            return [byte_names(text) + END]
        plan: list[str | int] = []
        for part in self.borders.split(text) if self.borders else [text]:
            if part in self.special:
                plan.append(self.special[part])
            elif part:
                plan += [word + END for word, _ in self.split(self.normalize(part))]
        return plan


class Decoder:
    """Ids back to text: token names with a space between, special tokens included."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        names = {**spec["model"]["vocab"], **{t["content"]: t["id"] for t in spec["added_tokens"]}}
        self.names = {i: name.encode() for name, i in names.items()}

    def decode(self, ids: bytes) -> str:
        return b" ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode()


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    return Encoder(definition)


@lru_cache(maxsize=2)
def decoder(definition: str) -> Decoder:
    return Decoder(definition)


def encode_udf(spark: SparkSession, definition: str):
    """A function from texts to ids, as little-endian unsigned 32-bit numbers; null counts as empty.

    The vocabulary travels with it, so executors need no tokenizer file.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(encoder(shared.value).encode_column(texts), pa.binary())

    encode.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    # Not deterministic for Spark only, so that it runs once and not per use of the result.
    return F.arrow_udf(encode, "binary").asNondeterministic()


def round_trip(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` and ``decoded`` (the text made from the ids again) of every document.

    Documents go through in small slices, since decoded texts are longer than their originals.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                keys, texts = batch.slice(at, SLICE).columns
                ids = encoder(shared.value).encode(texts.to_pylist())
                decoded = map(decoder(shared.value).decode, ids)
                yield pa.RecordBatch.from_arrays([keys, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                                                 [key, "ids", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(convert, f"`{key}` {kind}, ids binary, decoded string")
