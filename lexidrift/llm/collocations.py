"""Find phrases whose words stand together more often than their parts would by chance.

Every run of words gets a Rabin-Karp fingerprint: prefix sums of a polynomial over the
hashes of the words give the fingerprint of any run in one subtraction.  Only runs whose
fingerprint is frequent across the corpus are spelled out and counted again by their words,
so that equal fingerprints of different words cannot add up.

Texts are numbered once, in blocks of bounded size.  A block sends each fingerprint once
with its count.  Runs of three words and more are only counted where all pairs of words in
them are frequent, as a phrase cannot be more frequent than its parts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexidrift.llm.storage import RunFolder
from lexidrift.llm.words import text_column

NO_LANGUAGE = "und"
# Bytes of text from which a block is full.
BLOCK_BYTES = 4 << 20
# Rows that a task hands over at a time.
ROWS_AT_ONCE = 1 << 16
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes(ord(".") if b in _BREAKS else b + 32 if 65 <= b <= 90 else b for b in range(256))
_BASE = 0x9E3779B97F4A7C15
_BLOCKS = "block long, langs array<string>, words array<binary>, places binary"
_GRAMS = pa.schema({"block": pa.int64(), "gram": pa.int64(), "n": pa.int64()})
_SPELLED = pa.schema({"lang": pa.string(), "phrase": pa.string(), "size": pa.int32(), "n": pa.int64()})


def phrase_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a text, with ``.`` wherever a phrase must end."""
    return text.translate(_PLAIN).replace(b".", b" . ").split() if text else []


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as one row each: its words with their languages, and the texts as places in that list (0: a break)."""
    first, number, filled = TaskContext.get().partitionId() << 32, 0, 0

    def new_numbers():
        following = count(1).__next__
        return defaultdict(lambda: defaultdict(following, {b".": 0}))

    def block() -> pa.RecordBatch:
        known = sorted((k, lang, word) for lang, words in numbers.items() for word, k in words.items() if k)
        return pa.RecordBatch.from_pydict({
            "block": pa.array([first + number], pa.int64()), "langs": pa.array([["", *[lang for _, lang, _ in known]]], pa.list_(pa.string())),
            "words": pa.array([[b".", *[word for _, _, word in known]]], pa.list_(pa.binary())), "places": pa.array([b"".join(places)], pa.binary())})

    numbers, places = new_numbers(), []
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), text_column(batch), strict=True):
            words = phrase_words(text)
            if not words:
                continue
            places.append(np.fromiter(map(numbers[lang].__getitem__, [*words, b"."]), np.uint32, len(words) + 1).tobytes())
            filled += len(text)
            if filled >= BLOCK_BYTES:
                yield block()
                numbers, places, filled, number = new_numbers(), [], 0, number + 1
    if places:
        yield block()


class Runs:
    """All runs of words of a block; ``known`` holds the frequent fingerprints that occur in it, if they are known yet."""

    def __init__(self, row: dict):
        self.langs, self.words = row["langs"], row["words"]
        self.places = np.frombuffer(row["places"], np.uint32)
        self.known = np.sort(np.array(row["known"], np.int64)) if "known" in row else None
        hashes = np.array([xxhash.xxh3_64_intdigest(lang.encode() + b" " + word) for lang, word in zip(self.langs, self.words, strict=True)], np.uint64)
        size = len(self.places)
        self._powers, self._inverse = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)]))
                                       for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes[self.places] * self._powers[:size])])
        self._breaks = np.concatenate([[0], np.cumsum(self.places == 0)])

    def fingerprints(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the runs of ``size`` words that may be frequent, and their fingerprints."""
        last = len(self.places) - size + 1
        if last <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        whole = self._breaks[size:] == self._breaks[:last]
        if size > 2 and self.known is not None:
            whole &= self._common_pairs[size - 1:][:last] - self._common_pairs[:last] == size - 1
        at = np.flatnonzero(whole)
        return at, ((self._sums[at + size] - self._sums[at]) * self._inverse[at]).view(np.int64)

    @cached_property
    def _common_pairs(self) -> np.ndarray:
        """How many frequent pairs of words start before each place."""
        at, pairs = self.fingerprints(2)
        common = np.zeros(len(self.places), np.int64)
        common[at] = np.isin(pairs, self.known)
        return np.concatenate([[0], np.cumsum(common)])

    def phrases(self, size: int) -> Iterator[tuple[str, bytes, int]]:
        """Language, words and count of the runs of ``size`` words with a known fingerprint, told apart by their words."""
        at, found = self.fingerprints(size)
        at = at[np.isin(found, self.known)]
        same = self.places[at].astype(np.uint64)
        for k in range(1, size):
            same = np.unique(same << np.uint64(32) | self.places[at + k], return_inverse=True)[1].astype(np.uint64)
        _, first, n = np.unique(same, return_index=True, return_counts=True)
        for start, times in zip(at[first].tolist(), n.tolist(), strict=True):
            words = self.places[start:start + size].tolist()
            yield self.langs[words[0]], b" ".join([self.words[w] for w in words]), times

    def language_sizes(self) -> dict[str, int]:
        """Words of the block in each language."""
        sizes: dict[str, int] = defaultdict(int)
        for lang, n in zip(self.langs, np.bincount(self.places, minlength=len(self.langs)).tolist(), strict=True):
            if lang:
                sizes[lang] += n
        return sizes


def _grams(row: dict, sizes: Sequence[int]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of a block with their counts, a bounded number at a time."""
    runs = Runs(row)
    for size in sizes:
        grams, n = np.unique(runs.fingerprints(size)[1], return_counts=True)
        for at in range(0, len(grams), ROWS_AT_ONCE):
            part = grams[at:at + ROWS_AT_ONCE]
            yield pa.RecordBatch.from_pydict({"block": np.full(len(part), row["block"]), "gram": part, "n": n[at:at + ROWS_AT_ONCE].astype(np.int64)})


def _spelled(row: dict, sizes: Sequence[int]) -> Iterator[pa.RecordBatch]:
    """Frequent phrases of a block with their counts; a phrase of no words has the size of the language."""
    runs = Runs(row)
    found = chain(((lang, b"", 0, n) for lang, n in runs.language_sizes().items()),
                  ((lang, phrase, size, n) for size in sizes for lang, phrase, n in runs.phrases(size)))
    while rows := list(islice(found, ROWS_AT_ONCE)):
        langs, phrases, lengths, n = zip(*rows, strict=True)
        yield pa.RecordBatch.from_pydict({"lang": pa.array(langs, pa.string()), "phrase": pa.array(phrases, pa.string()),
                                          "size": pa.array(lengths, pa.int32()), "n": pa.array(n, pa.int64())})


def _count(sizes: Sequence[int]):
    """Fingerprints of blocks of which no frequent ones are known yet."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield from _grams(batch.slice(k, 1).to_pylist()[0], sizes)

    return run


def _with_known(describe, sizes: Sequence[int], schema: pa.Schema):
    """``describe`` for a block and the frequent fingerprints that occur in it."""
    def run(block: pa.Table, grams: pa.Table) -> pa.Table:
        parts = [part for row in block.to_pylist() for part in describe({**row, "known": grams.column("gram").to_numpy()}, sizes)]
        return pa.Table.from_batches(parts, schema)

    return run


def frequent_phrases(docs: DataFrame, folder: RunFolder, least: int, longest: int) -> DataFrame:
    """All phrases of 1 to ``longest`` words that occur ``least`` times or more in their language.

    Returns ``lang``, ``phrase``, ``size`` (words) and ``n``; rows of size 0 have the number of
    words of each language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string").alias("text"))
    # Without these settings Parquet holds a hundred rows before it looks at their size, and a row is a whole block.
    often = {"parquet.block.size": BLOCK_BYTES, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}
    blocks = folder.keep(texts.mapInArrow(_number_words, _BLOCKS), "blocks", **often)
    fields = "block long, gram long, n long"

    def frequent(grams: DataFrame, name: str) -> DataFrame:
        """The frequent fingerprints of each block."""
        common = folder.keep(grams.groupBy("gram").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("gram"), name)
        return folder.keep(grams.join(common, "gram", "left_semi").select("block", "gram"), f"{name}-by-block")

    def with_known(grams: DataFrame, describe, sizes: Sequence[int], schema: pa.Schema, names: str) -> DataFrame:
        # Fingerprints are sorted by block and reach a task one block at a time, so no task holds the lists of many blocks.
        return blocks.groupBy("block").cogroup(grams.groupBy("block")).applyInArrow(_with_known(describe, sizes, schema), names)

    known = frequent(blocks.mapInArrow(_count([1, 2]), fields), "short")
    if longest > 2:
        longer = folder.keep(with_known(known, _grams, range(3, longest + 1), _GRAMS, fields), "long-grams")
        known = known.unionByName(frequent(longer, "long"))
    spelled = with_known(known, _spelled, range(1, longest + 1), _SPELLED, "lang string, phrase string, size int, n long")
    return folder.keep(spelled.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("size") == 0)), "phrases")


def mine_collocations(docs: DataFrame, least: int = 100, longest: int = 5, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language by how tightly their words are bound.

    ``docs`` has ``lang`` (null: ``und``) and ``text``.  Words are lower-cased (A-Z) runs between
    spaces and tabs; phrases of 2 to ``longest`` words lie between line ends and ``.,;:!?`` and occur
    ``least`` times or more.  Cut in two, a phrase is as tight as 1000 * its count * words of
    the language / (count of the first part * count of the rest), rounded down; its loosest cut
    counts.  A phrase that only occurs inside a longer one is left out.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its count), ``l`` and ``r`` (counts of
    the two parts), ``n`` (words of the language) and ``score``.  Ties go to the more frequent
    phrase, then to the lower one in byte order.  Null and empty texts hold no words.
    """
    folder = RunFolder(docs.sparkSession, "collocations")
    phrases = frequent_phrases(docs, folder, least, longest)
    sizes = phrases.filter("size = 0").select("lang", F.col("n").alias("total"))
    counts = phrases.filter("size > 0").select("lang", "phrase", "n")
    candidates = phrases.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    # A phrase that always stands inside a longer one always stands inside one that is a single word longer.
    inner = F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")))
    covered = candidates.filter("size > 2").select("lang", inner.alias("phrase"), "a")
    cuts = (candidates.join(covered, ["lang", "phrase", "a"], "left_anti")
            .select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
            .withColumn("first", F.expr("substring_index(phrase, ' ', cut)")).withColumn("rest", F.expr("substring_index(phrase, ' ', cut - size)"))
            .join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
            .join(sizes, "lang"))
    # Products of counts pass 64 bits, decimals of 38 digits hold them.
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(total as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    loosest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "cut", "a", "l", "r", F.col("total").alias("n"))).alias("found"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (loosest.select("lang", "phrase", "found.*").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
