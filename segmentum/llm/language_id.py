"""Language identification by a small bidirectional gated recurrent network over bytes.

The network reads a window of bytes from both ends and labels every position; a
document's probabilities are the mean over all its positions. It is trained in numpy by
backpropagation through time on a bounded sample of labelled texts, and runs over whole
texts in windows, thousands at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentum.runtime import ship_package

# Positions that the network reads in one go; longer texts are cut into windows.
WINDOW = 64
UNITS = 12
# The training sample: at most so many texts of a language, with so many characters of each.
TEXTS_PER_LANGUAGE, CHARS_PER_TEXT = 400, 1000
STEPS, BATCH, RATE = 300, 256, 0.01
# Windows that run together when texts are labelled.
TOGETHER = 4096
UNKNOWN = "und"


@dataclass
class Reader:
    """One direction: per byte an input to gate and candidate, and the weights of the state."""

    inputs: np.ndarray   # 2 * UNITS x 256
    weights: np.ndarray  # 2 * UNITS x UNITS

    def states(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States after every position of ``data`` (positions x windows), with gates and candidates."""
        table = np.ascontiguousarray(self.inputs.T)
        length, width = data.shape
        states = np.zeros((length + 1, UNITS, width), np.float32)
        inner = np.empty((length, 2 * UNITS, width), np.float32)
        for t in range(length):
            a = inner[t]
            np.matmul(self.weights, states[t], out=a)
            a += table[data[t]].T
            np.tanh(a, out=a)
            gate, candidate = a[:UNITS], a[UNITS:]
            gate += 1
            gate *= 0.5
            np.subtract(candidate, states[t], out=states[t + 1])
            states[t + 1] *= gate
            states[t + 1] += states[t]
        return states, inner

    def gradients(self, data: np.ndarray, states: np.ndarray, inner: np.ndarray,
                  wanted: np.ndarray) -> list[np.ndarray]:
        """Gradients of ``inputs`` and ``weights`` from those of every state, from the last position back."""
        back, weights = np.zeros_like(states[0]), np.zeros_like(self.weights)
        steps = np.empty_like(inner)
        for t in range(len(data) - 1, -1, -1):
            gate, candidate = inner[t, :UNITS], inner[t, UNITS:]
            back += wanted[t]
            steps[t, :UNITS] = back * (candidate - states[t]) * 2 * gate * (1 - gate)
            steps[t, UNITS:] = back * gate * (1 - candidate * candidate)
            weights += steps[t] @ states[t].T
            back = back * (1 - gate) + self.weights.T @ steps[t]
        flat = steps.transpose(1, 0, 2).reshape(2 * UNITS, -1)
        inputs = np.stack([np.bincount(data.ravel(), row, 256) for row in flat])
        return [inputs.astype(np.float32), weights]


def softmax(scores: np.ndarray) -> np.ndarray:
    """Along the axis before the last."""
    scores = np.exp(scores - scores.max(axis=-2, keepdims=True))
    return scores / scores.sum(axis=-2, keepdims=True)


class Network:
    def __init__(self, languages: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.languages = languages
        self.readers = [Reader(draw(2 * UNITS, 256), draw(2 * UNITS, UNITS)) for _ in range(2)]
        self.out = [draw(len(languages), UNITS) for _ in range(2)]
        self.bias = np.zeros((len(languages), 1), np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [p for reader in self.readers for p in (reader.inputs, reader.weights)] + [*self.out, self.bias]

    def label(self, data: np.ndarray) -> np.ndarray:
        """Probabilities of every language at every position: positions x languages x windows."""
        scores = self.out[0] @ self.readers[0].states(data)[0][1:]
        scores += (self.out[1] @ self.readers[1].states(data[::-1])[0][1:])[::-1]
        scores += self.bias
        return softmax(scores)

    def step(self, data: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross entropy over all positions that hold text."""
        runs = [reader.states(part) for reader, part in zip(self.readers, (data, data[::-1]))]
        scores = self.out[0] @ runs[0][0][1:] + (self.out[1] @ runs[1][0][1:])[::-1] + self.bias
        error = softmax(scores)
        error[:, language, np.arange(len(language))] -= 1
        error *= (data > 0)[:, None, :] / max(1, np.count_nonzero(data))
        error = error.astype(np.float32)
        grown, outs = [], []
        for reader, out, (states, inner), own, part in zip(self.readers, self.out, runs, (error, error[::-1]),
                                                           (data, data[::-1])):
            outs.append(np.einsum("tcb,tub->cu", own, states[1:], optimize=True))
            grown += reader.gradients(part, states, inner, out.T @ own)
        return [*grown, *outs, error.sum(axis=(0, 2))[:, None]]

    def train(self, texts: list[tuple[str, str]], seed: int = 1) -> None:
        """Fit to pairs of text and language with Adam; every language is drawn equally often."""
        rng = np.random.default_rng(seed)
        by_language = [windows([t for t, name in texts if name == language])[0] for language in self.languages]
        means = [np.zeros_like(p) for p in self.parameters()]
        squares = [np.zeros_like(p) for p in self.parameters()]
        for step in range(1, STEPS + 1):
            language = rng.integers(len(self.languages), size=BATCH)
            data = np.stack([by_language[i][rng.integers(len(by_language[i]))] for i in language], axis=1)
            rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
            for p, g, m, s in zip(self.parameters(), self.step(data, language), means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)

    def classify(self, texts: list[str]) -> list[tuple[str, float]]:
        """The most probable language of every text and its mean probability over all positions."""
        data, owner = windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(data), TOGETHER):
            part = np.ascontiguousarray(data[at:at + TOGETHER].T)
            labels = np.einsum("tcb,tb->bc", self.label(part), (part > 0).astype(np.float32), optimize=True)
            np.add.at(totals, owner[at:at + TOGETHER], labels)
        shares = totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)
        best = shares.argmax(axis=1)
        return [(self.languages[i], min(1.0, float(row[i]))) for i, row in zip(best, shares)]


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Whole texts as rows of WINDOW bytes, the last of each filled with 0, and the text of every row."""
    data = [text.encode() for text in texts]
    rows = [max(1, -(-len(d) // WINDOW)) for d in data]
    joined = b"".join(d.ljust(n * WINDOW, b"\0") for d, n in zip(data, rows))
    return (np.frombuffer(joined, np.uint8).reshape(-1, WINDOW).astype(np.intp),
            np.repeat(np.arange(len(texts)), rows))


def training_sample(docs: DataFrame, text: str = "text", language: str = "lang",
                    key: str = "doc_id") -> list[tuple[str, str]]:
    """At most TEXTS_PER_LANGUAGE texts of every language, chosen by a hash of the key.

    Of long texts, CHARS_PER_TEXT characters from a place chosen by the same hash.
    """
    labelled = docs.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in labelled.groupBy(language).count().collect()}
    if not counts:
        return []
    point = F.xxhash64(F.col(key), F.lit("sample"))
    # A little more than needed by chance, so that a cut leaves the bound filled.
    share = F.element_at(F.create_map(*[F.lit(x) for name, n in counts.items() for x in (
        name, min(1.0, 1.3 * TEXTS_PER_LANGUAGE / n))]), F.col(language))
    start = F.pmod(point, F.greatest(F.lit(1), F.char_length(text) - CHARS_PER_TEXT)) + 1
    rows = (labelled.where(F.pmod(point, F.lit(1_000_003)) < share * 1_000_003)
            .select(F.col(language), F.substring(F.col(text), start.cast("int"), F.lit(CHARS_PER_TEXT)), point)
            .collect())
    chosen: dict[str, list[str]] = {}
    for name, part, _ in sorted(rows, key=lambda r: (r[2], r[1])):
        if len(chosen.setdefault(name, [])) < TEXTS_PER_LANGUAGE:
            chosen[name].append(part)
    return [(part, name) for name in sorted(chosen) for part in chosen[name]]


def train_network(sample: list[tuple[str, str]]) -> Network | None:
    """A network for the languages of the sample; None without a sample."""
    if not sample:
        return None
    network = Network(sorted({name for _, name in sample}))
    network.train(sample)
    return network


def language_udf(docs: DataFrame, network: Network | None):
    """A function from texts to ``lang`` and ``score``.

    Null texts, texts without a letter, and all texts if there is no network get UNKNOWN and 0.
    """
    ship_package(docs.sparkSession)

    def languages(texts: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(texts), 128):
            part = [text or "" for text in texts.slice(at, 128).to_pylist()]
            known = [i for i, text in enumerate(part) if network and any(map(str.isalpha, text))]
            labels = dict(zip(known, network.classify([part[i] for i in known]))) if known else {}
            found += [labels.get(i, (UNKNOWN, 0.0)) for i in range(len(part))]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    languages.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(languages, "struct<lang: string, score: double>")


def held_out(key: Column) -> Column:
    """A fixed fifth of all documents, kept from training to measure accuracy."""
    return F.crc32(key.cast("string")) % 5 == 0
