"""Find passages of benchmark items in documents by Wu-Manber search over words.

Every 13 consecutive words of an item are one test string.  For the strings of
one length, a shift table tells from the last few words at a position how far
the search may move on without missing a string; where the shift is zero, the
bucket of strings that end in these words is compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexidrift.llm.annotate import annotate_texts
from lexidrift.llm.storage import RunFolder
from lexidrift.llm.words import alphanumeric_words

WINDOW = 13
SUFFIX_WORDS = 3
# Benchmark text searched for in one pass; a larger benchmark takes more passes.
PASS_BYTES = 32 << 20


class WuManber:
    """Search for many word sequences of one length at once."""

    def __init__(self, strings: dict[tuple[bytes, ...], list[str]], length: int):
        self.length, self.suffix = length, min(SUFFIX_WORDS, length)
        self.furthest = length - self.suffix + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list[tuple[list[bytes], list[str]]]] = {}
        for words, items in strings.items():
            for end in range(self.suffix, length + 1):
                block = words[end - self.suffix:end]
                self.shift[block] = min(self.shift.get(block, self.furthest), length - end)
            self.buckets.setdefault(words[-self.suffix:], []).append((list(words), items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, list[str]]]:
        """Start and items of every occurrence, from left to right."""
        end, last, suffix, length = self.length, len(words), self.suffix, self.length
        shift, furthest = self.shift, self.furthest
        while end <= last:
            block = tuple(words[end - suffix:end])
            step = shift.get(block, furthest)
            if step:
                end += step
                continue
            window = words[end - length:end]
            for string, items in self.buckets.get(block, ()):
                if string == window:
                    yield end - length, items
            end += 1


def searchers(items: Iterable[tuple[object, bytes | None]], window: int = WINDOW) -> list[WuManber]:
    """One search per string length; an item of fewer words than a window is one string."""
    by_length: dict[int, dict[tuple[bytes, ...], list[str]]] = {}
    for item_id, text in items:
        words = tuple(alphanumeric_words(text))
        size = min(window, len(words))
        for start in range(len(words) - size + 1) if size else ():
            ids = by_length.setdefault(size, {}).setdefault(words[start:start + size], [])
            if item_id is not None and str(item_id) not in ids:
                ids.append(str(item_id))
    return [WuManber(strings, length) for length, strings in sorted(by_length.items())]


def merged_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join overlapping and touching (start, end) spans."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _search(items: list[tuple[object, bytes | None]], window: int) -> Callable:
    def prepare():
        tables = searchers(items, window)

        def search(text: bytes | None) -> tuple:
            words = alphanumeric_words(text)
            spans, found = [], set()
            for table in tables:
                for start, ids in table.find(words):
                    spans.append((start, start + table.length))
                    found.update(ids)
            return len(words), [{"start": a, "end": b} for a, b in merged_spans(spans)], sorted(found)

        return search

    return prepare


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def find_contamination(docs: DataFrame, benchmark: DataFrame, carry: list[str] | None = None,
                       window: int = WINDOW) -> DataFrame:
    """Mark the words of each document that lie inside a test string of the benchmark.

    Returns a row per document: the struct ``document`` (the ``carry`` columns, all by
    default) and ``n_words``, ``spans`` (word ranges inside occurrences, end excluded),
    ``items`` (sorted item ids as strings), ``n_hit`` and ``contaminated`` (at least one
    word, and a twentieth of all words, are inside).

    Null, empty and wordless texts have no words and are clean.  Benchmark rows without
    text hold no strings; one without ``item_id`` marks words but is not listed.  The
    benchmark is searched for in passes of at most ``PASS_BYTES`` of text (or one item,
    if that is longer), so its size does not bind the memory of a task.
    """
    folder = RunFolder(docs.sparkSession, "decontamination")
    bench = benchmark.select("item_id", F.col("text").cast("string").alias("text"))
    total = bench.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = int(total // PASS_BYTES) + 1
    names = docs.columns if carry is None else carry
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("document"), "text",
                         F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"),
                         F.array().cast("array<string>").alias("items"))
    for k in range(passes):
        part = bench.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        items = [(r["item_id"], r["text"].encode() if r["text"] else None) for r in part.toLocalIterator()]
        more = k + 1 < passes
        marked = annotate_texts(marked, _search(items, window),
                                [("n_words", pa.int64()), ("spans", _SPANS), ("items", pa.list_(pa.string()))],
                                ["document", "spans", "items"] + ["text"] * more)
        marked = marked.select(
            "document.document", *(["document.text"] if more else []), "found.n_words",
            F.concat("document.spans", "found.spans").alias("spans"),
            F.array_sort(F.array_union("document.items", "found.items")).alias("items"))
        if more:
            marked = folder.keep(marked, f"pass-{k}")
    inside = F.expr("""aggregate(array_sort(spans), named_struct('end', 0L, 'hit', 0L), (a, s) -> named_struct(
        'end', greatest(a.end, s.end), 'hit', a.hit + greatest(0L, s.end - greatest(a.end, s.start)))).hit""")
    return marked.withColumn("n_hit", inside).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
