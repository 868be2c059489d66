"""Token files: one zstandard frame per document, with a seek table at the end.

A file is a sequence of independent frames, so any zstandard tool can unpack it, and a
reader can also fetch single documents. Its parts, in order:

* for every document a frame with its ids as little-endian unsigned 32-bit numbers,
* a skippable frame with the documents' keys as little-endian signed 64-bit numbers,
* a skippable frame with the seek table of the zstandard seekable format: per frame the
  compressed size, the size and the low 32 bits of the XXH64 of its content.

Files follow each other in ascending order of the keys.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from segmentum.llm.words import PLAIN, WordEncoder, byte_names
from segmentum.llm.tables import stored
from segmentum.runtime import ship_package

KEYS_FRAME, SEEK_TABLE_FRAME, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


class LibraryEncoder(WordEncoder):
    """The tokenizers library with one of its files, special tokens in texts included.

    Plain words go in by the hundred, with a tokenizer that only splits at spaces: nothing
    else in the file's preparation of texts would change them. Their ids part after the
    tokens that end a word.
    """

    most_known = 300_000

    def __init__(self, definition: str):
        super().__init__()
        self.library, self.spaced = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        for tokenizer in (self.library, self.spaced):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        self.spaced.normalizer = normalizers.Sequence([])
        self.spaced.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        suffix = self.library.model.end_of_word_suffix
        vocabulary = self.library.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for name, i in vocabulary.items() if name.endswith(suffix)]] = True

    def encode_words(self, words: list[str]) -> list[bytes]:
        plain = [i for i, word in enumerate(words) if PLAIN.fullmatch(word)]
        found: dict[int, bytes] = {}
        for at in range(0, len(plain), 200):
            some = plain[at:at + 200]
            text = " ".join([byte_names(words[i]) for i in some])
            ids = np.array(self.spaced.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            data = ids.tobytes()
            found.update(zip(some, (data[a:b] for a, b in zip([0, *ends], ends)), strict=True))
        for i, word in enumerate(words):
            if i not in found:
                found[i] = np.array(self.library.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return [found[i] for i in range(len(words))]


@lru_cache(maxsize=2)
def library_encoder(definition: str) -> LibraryEncoder:
    return LibraryEncoder(definition)


class TokenFileWriter:
    """Writes documents one by one to an open binary file."""

    def __init__(self, file):
        self.file, self.keys, self.entries = file, [], []
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, key: int, ids: bytes) -> None:
        packed = self.compressor.compress(ids)
        self.file.write(packed)
        self.keys.append(key)
        self.entries.append((len(packed), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))

    def finish(self) -> None:
        keys = np.array(self.keys, "<i8").tobytes()
        keys_frame = struct.pack("<II", KEYS_FRAME, len(keys)) + keys
        # The keys are a frame to the seek table too, without content.
        entries = np.array([*self.entries, (len(keys_frame), 0, 0)], ENTRY).tobytes()
        self.file.write(keys_frame + struct.pack("<II", SEEK_TABLE_FRAME, len(entries) + 9) + entries
                        + struct.pack("<IBI", len(self.entries) + 1, HAS_CHECKSUMS, SEEKABLE))


class TokenFile:
    """Reads single documents from an open binary file that can seek."""

    def __init__(self, file):
        self.file, end = file, file.seek(0, 2)
        frames, flags, magic = struct.unpack("<IBI", self.read(end - 9, 9))
        if magic != SEEKABLE or not flags & HAS_CHECKSUMS:
            raise ValueError("not a token file, or one that was cut off")
        table = end - 9 - frames * ENTRY.itemsize
        entries = np.frombuffer(self.read(table, frames * ENTRY.itemsize), ENTRY)
        self.entries = entries[:-1]
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.keys = np.frombuffer(self.read(int(self.starts[-1]) + 8, 8 * (frames - 1)), "<i8")

    def read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def ids(self, number: int) -> bytes:
        """The ids of the document at a position; only its own frame is read and unpacked."""
        entry = self.entries[number]
        packed = self.read(int(self.starts[number]), int(entry["packed"]))
        ids = zstandard.ZstdDecompressor().decompress(packed, max_output_size=int(entry["size"]))
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"document {number} is damaged")
        return ids

    def find(self, key: int) -> list[bytes]:
        """The ids of all documents with a key."""
        low, high = np.searchsorted(self.keys, [key, key + 1])
        return [self.ids(number) for number in range(low, high)]


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and write token files in ascending order of ``key``.

    ``folder`` is a URI that all executors reach. Returns the list of files: ``part`` (their
    order), ``file``, ``n_docs`` and ``n_tokens``. A task that runs again writes a new file,
    and only files of finished tasks are listed. A null text is empty; equal keys stay
    together; keys are whole numbers and not null.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.zst"
        documents = tokens = 0
        writer = None
        for batch in batches:
            if writer is None:
                file = store.open_output_stream(f"{path}/{name}", compression=None)
                writer = TokenFileWriter(file)
            ids = library_encoder(shared.value).encode_column(batch.column("text"))
            for one, body in zip(batch.column("key").to_pylist(), ids):
                writer.add(one, body + end)
                documents, tokens = documents + 1, tokens + len(body) // 4 + 1
        if writer is not None:
            writer.finish()
            file.close()
            yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), "file": f"{folder}/{name}",
                                               "n_docs": documents, "n_tokens": tokens}])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .repartitionByRange(parts, "key").sortWithinPartitions("key", "text"))
    return stored(ordered.mapInArrow(write, "part long, file string, n_docs long, n_tokens long"), "token_files")


def read_token_files(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``start`` (ids in all documents before it) and ``ids`` of every document in the listed files."""
    ship_package(files.sparkSession)
    # The window runs over one row per file.
    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["file"])
                with store.open_input_file(path) as opened:
                    file = TokenFile(opened)
                    ends = row["before"] + np.cumsum(file.entries["size"] // 4, dtype=np.int64)
                    starts = ends - file.entries["size"] // 4
                    for at in range(0, len(file.keys), 1000):
                        some = range(at, min(at + 1000, len(file.keys)))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(file.keys[some.start:some.stop]), pa.array(starts[some.start:some.stop]),
                             pa.array([file.ids(i) for i in some], pa.binary())], [key, "start", "ids"])

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (files.withColumn("before", before).select("file", "before").repartition(tasks, "file")
            .mapInArrow(read, f"`{key}` long, start long, ids binary"))
