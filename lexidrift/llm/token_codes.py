"""Write token ids as directly addressable codes.

An id is cut into 8-bit chunks, lowest first.  Level 0 holds the first chunk of
every id; a continuation bitmap marks the ids that go on, and level 1 holds their
second chunks, and so on.  A rank directory (ones before each 512-bit block of the
bitmap) turns a position on one level into a position on the next, so any single
id is read in a few steps and no block of ids needs decoding.

File layout, little-endian: magic ``DACTOK01``; uint64 counts of documents, ids and
levels; int64 document ids; uint64 first id of each document, then the total; for
each level a uint64 count of chunks, the chunks, the bitmap (uint64 words) and the
rank directory (uint64 values).  Every section is padded to 8 bytes.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexidrift.llm.storage import RunFolder

MAGIC = b"DACTOK01"
BLOCK_BITS = 512
END_ID = 0
# A file is closed once it holds this many ids.
FILE_IDS = 4 << 20
# Words whose ids a process remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
TEXTS_AT_ONCE = 256


def _padded(array: np.ndarray) -> bytes:
    raw = array.tobytes()
    return raw + bytes(-len(raw) % 8)


def pack(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One file of documents with their token ids."""
    levels, rest = [], ids.astype(np.uint64)
    while True:
        goes_on = rest >= 256
        bits = np.packbits(np.pad(goes_on, (0, -len(rest) % BLOCK_BITS)), bitorder="little").view("<u8")
        ones = np.bitwise_count(bits).reshape(-1, BLOCK_BITS // 64).sum(axis=1, dtype=np.uint64)
        ranks = np.concatenate(([0], np.cumsum(ones)))[:-1] if len(ones) else np.empty(0)
        levels += [np.array([len(rest)], "<u8").tobytes(), _padded((rest & np.uint64(255)).astype("u1")),
                   _padded(bits), _padded(ranks.astype("<u8"))]
        rest = rest[goes_on] >> np.uint64(8)
        if not len(rest):
            break
    starts = np.concatenate(([0], np.cumsum(lengths))).astype("<u8")
    head = np.array([len(doc_ids), len(ids), len(levels) // 4], "<u8")
    return b"".join([MAGIC, _padded(head), _padded(doc_ids.astype("<i8")), _padded(starts), *levels])


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        self._data, self._at = data, 8
        documents, self.n_ids, levels = map(int, self._take("<u8", 3))
        self.doc_ids = self._take("<i8", documents)
        self.starts = self._take("<u8", documents + 1).astype(np.int64)
        self._levels = []
        for _ in range(levels):
            count = int(self._take("<u8", 1)[0])
            blocks = -(-count // BLOCK_BITS)
            self._levels.append((self._take("u1", count), self._take("<u8", blocks * BLOCK_BITS // 64), self._take("<u8", blocks)))

    def _take(self, kind: str, count: int) -> np.ndarray:
        found = np.frombuffer(self._data, kind, count, self._at)
        self._at += found.nbytes + -found.nbytes % 8
        return found

    def __len__(self) -> int:
        return self.n_ids

    def __getitem__(self, position: int) -> int:
        """The id at a position, from one chunk per level."""
        if not 0 <= position < self.n_ids:
            raise IndexError(position)
        value = 0
        for level, (chunks, bits, ranks) in enumerate(self._levels):
            value |= int(chunks[position]) << (8 * level)
            word, bit = divmod(position, 64)
            if not int(bits[word]) >> bit & 1:
                break
            block = position // BLOCK_BITS
            below = int(bits[word]) & ((1 << bit) - 1)
            whole = bits[block * (BLOCK_BITS // 64):word]
            position = int(ranks[block]) + int(np.bitwise_count(whole).sum()) + below.bit_count()
        return value

    def all_ids(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self._levels):
            goes_on = np.unpackbits(bits.view("u1"), bitorder="little")[:len(chunks)].astype(bool)
            whole = chunks.astype(np.uint32)
            whole[goes_on] |= values << np.uint32(8)
            values = whole
        return values


def _open(path: str) -> tuple[fs.FileSystem, str]:
    # Hadoop writes local paths as file:/folder.
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


class Encoder:
    """Token ids of whole texts, with a memory for words.

    A byte-level tokenizer never joins characters across the start of a space that
    precedes other text.  Such texts are cut there and each distinct word is encoded
    once; the ids are those of the whole text.  Texts with runs of spaces, and texts for
    other kinds of tokenizers, are encoded as they are.
    """

    _OTHER_SPACE = re.compile(r" (?:\s|$)")
    _ANY_SPACE = re.compile(r"\s")

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        parts = json.loads(tokenizer_json)
        before = parts.get("pre_tokenizer") or {}
        self._line_end = self._ids("\n")
        self._by_word = (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
                         and not parts.get("normalizer") and len(self._line_end) == 1
                         and not any(self._ANY_SPACE.search(t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"]
                                     for t in parts.get("added_tokens", [])))
        self._known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: set[str]) -> None:
        """Encode new words in one go, one per line; a line end is a token of its own."""
        plain = [w for w in words if not self._ANY_SPACE.search(w)]
        for w in words.difference(plain):
            self._known[w] = self._ids(" " + w).tobytes()
        if plain:
            ids = self._ids("\n".join([" " + w for w in plain]))
            ends = [*np.flatnonzero(ids == self._line_end[0]).tolist(), len(ids)]
            raw, start = ids.tobytes(), 0
            for word, end in zip(plain, ends, strict=True):
                self._known[word] = raw[4 * start:4 * end]
                start = end + 1

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        whole = [not self._by_word or bool(self._OTHER_SPACE.search(text)) for text in texts]
        words = [[] if as_is else text.split(" ") for text, as_is in zip(texts, whole, strict=True)]
        firsts = [w.pop(0) if w else "" for w in words]
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        self._learn({w for w in set().union(*words) if w not in self._known})
        return [self._ids(text) if as_is else np.frombuffer(
                    b"".join([self._ids(first).tobytes(), *map(self._known.__getitem__, rest)]), "<u4")
                for text, as_is, first, rest in zip(texts, whole, firsts, words, strict=True)]


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> Encoder:
    """The encoder of this process: tasks that run one after another share its memory."""
    return Encoder(tokenizer_json)


def _write_files(tokenizer_json: str, target: str):
    schema = pa.schema([("part", pa.int64()), ("seq", pa.int64()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer_json)
        store, folder = _open(target)
        part, seq = TaskContext.get().partitionId(), 0
        docs: list[int] = []
        ids: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            # A fresh name for every attempt: a task that is run again never touches files of the first run.
            name = f"{part:06d}-{seq:05d}-{uuid.uuid4().hex}.dac"
            lengths = np.array([len(x) for x in ids], np.int64)
            data = pack(np.array(docs, np.int64), lengths, np.concatenate(ids))
            with store.open_output_stream(f"{folder}/{name}") as out:
                out.write(data)
            return pa.RecordBatch.from_pylist([{"part": part, "seq": seq, "path": f"{target}/{name}", "n_docs": len(docs), "n_ids": int(lengths.sum())}], schema=schema)

        held = 0
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(start, TEXTS_AT_ONCE)
                docs += rows.column("doc_id").to_pylist()
                for found in encoder.encode([text or "" for text in rows.column("text").to_pylist()]):
                    ids.append(np.append(found, np.uint32(END_ID)))
                    held += len(ids[-1])
                if held >= FILE_IDS:
                    yield close()
                    docs, ids, held, seq = [], [], 0, seq + 1
        if docs:
            yield close()

    return run, "part long, seq long, path string, n_docs long, n_ids long"


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: RunFolder) -> DataFrame:
    """Encode every text and write the ids in ascending ``doc_id`` order.

    Appends ``END_ID`` to each document; null is an empty text.  Rows without
    ``doc_id`` are left out, as they have no place in the order; repeated ids are
    written one after the other.  Returns the manifest: ``path``, ``n_docs``,
    ``n_ids`` and ``start`` (ids in all files before).  Files that the manifest does
    not name were left by failed attempts and mean nothing.
    """
    target = f"{folder.path}/tokens"
    store, path = _open(target)
    store.create_dir(path, recursive=True)
    run, schema = _write_files(tokenizer_json, target)
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    written = folder.keep(ordered.mapInArrow(run, schema), "files")
    # One row per file, so the running total is over a short table.
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return folder.keep(written.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))), "manifest")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            store, path = _open(row["path"])
            with store.open_input_file(path) as source:
                tokens = TokenFile(source.read())
            ids, starts = tokens.all_ids().astype("<u4"), tokens.starts
            yield pa.RecordBatch.from_pydict({
                "doc_id": tokens.doc_ids, "start": row["start"] + starts[:-1], "n_tokens": np.diff(starts),
                "ids_crc32": np.array([zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)], np.int64)})


def read_token_index(manifest: DataFrame) -> DataFrame:
    """Per document, from the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before; ``n_tokens`` includes the end id;
    the checksum is over all ids as little-endian 32-bit integers.
    """
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("path", "start").repartition(tasks).mapInArrow(
        _read_files, "doc_id long, start long, n_tokens long, ids_crc32 long")
