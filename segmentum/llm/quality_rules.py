"""Quality rules: repeated words first, then compression bands.

Text that compresses far better than prose repeats itself, and text that hardly
compresses is noise. Zstandard's ratio is taken over the whole text and over chunks that
cover it to its end, so that a bad stretch in a long text counts too. Ratios rise with length, and
so do the limits.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache
from math import log2

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import functions as F

from segmentum.llm.tables import WHITESPACE
from segmentum.runtime import ship_package

SYMBOLS = "#*$%&|<>"
LEAST_WORDS, MOST_REPEATED_PERCENT, WINDOW = 10, 20, 5

# Ordinary prose compresses within these limits (raw size by compressed size) at these lengths
# in bytes; between two lengths the limits follow the logarithm. Longer prose repeats more of
# itself, so they rise. Lists of scraps, text with a mark after every word and the like lie above.
BANDS = ((64, 0.0, 1.60), (256, 1.0, 1.75), (512, 1.1, 1.95), (1024, 1.2, 2.12), (2048, 1.3, 2.24), (4096, 1.4, 2.40),
         (8192, 1.4, 2.58), (16384, 1.5, 2.66), (65536, 1.5, 2.90), (262144, 1.5, 3.10))
CHUNK_BYTES, MOST_BAD_CHUNKS = 4096, 0.25

_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_VERDICT = f"struct<{', '.join(f'{name}: long' for name in _FIELDS)}, base_failed: boolean, kept: boolean>"


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3)


def ratio(data: bytes) -> float:
    return len(data) / len(_compressor().compress(data))


def in_band(data: bytes) -> bool:
    """Whether the text compresses like prose of its length."""
    lengths, *limits = zip(*BANDS)
    low, high = (np.interp(log2(len(data)), np.log2(lengths), limit) for limit in limits)
    return low <= ratio(data) <= high


def within_bands(data: bytes) -> bool:
    """Whether the text as a whole, and enough of its chunks, compress like prose."""
    if data and not in_band(data):
        return False
    chunks = [*range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    if chunks and len(data) % CHUNK_BYTES:
        chunks.append(len(data) - CHUNK_BYTES)  # overlaps the one before
    bad = sum(not in_band(data[at:at + CHUNK_BYTES]) for at in chunks)
    return bad <= MOST_BAD_CHUNKS * len(chunks)


def repeated_words(words: list) -> int:
    """Words in windows of WINDOW words that the text has twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + WINDOW - max(at, end)
            end = at + WINDOW
    return covered


def judge(text: str | None) -> tuple:
    """The fields of a verdict for one text; null counts as empty."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(WHITESPACE)]
    repeated = repeated_words(words)
    failed = len(words) < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * len(words)
    return (len(words), len(text) - sum(map(text.count, WHITESPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, failed, not failed and within_bands(data))


def quality_udf(spark):
    """A function from texts to verdicts: counts, ``base_failed`` and ``kept``.

    ``base_failed`` is true for texts of fewer than LEAST_WORDS words and for those with more
    than MOST_REPEATED_PERCENT of their words in repeated windows. ``kept`` also asks for the
    compression bands.
    """
    ship_package(spark)

    def verdicts(texts: pa.Array) -> pa.Array:
        columns = zip(*(judge(text.as_py()) for text in texts)) if len(texts) else [[]] * 7
        types = [pa.int64()] * len(_FIELDS) + [pa.bool_()] * 2
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          [*_FIELDS, "base_failed", "kept"])

    verdicts.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(verdicts, _VERDICT)
