"""Align the tokens that two tokenizers make of the same text.

Both tokenizers cover the same bytes, so a byte offset where a token of each ends cuts
both id lists.  The slices between two such offsets are groups: the smallest runs of
tokens that cover the same text.  Every token of a group is linked with every token of
the other tokenizer in it, and how many documents hold a link tells which pairs of ids
stand for each other across the corpus.

The first tokenizer is a byte-level BPE (``tokenizers`` JSON), the second a
sentencepiece BPE model, which puts a space before each text; the first one reads the
text with that space.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterable
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexidrift.llm.annotate import annotate_texts
from lexidrift.llm.storage import RunFolder

# No token of either tokenizer reaches over these places: before a space that follows something
# visible, and between a Latin letter and a punctuation mark.
_CUT = re.compile(r"(?<=\S)(?= )|(?<=[a-zA-ZÀ-ÖØ-öø-ɏ])(?=[.,;:!?])")
# White space other than one space at the start of a piece.
_OTHER_SPACE = re.compile(r"(?s:.)\s|^[^\S ]")
_MARK = frozenset(".,;:!?")
_SPACE = "▁"
# Pieces of text whose alignment a process remembers.
REMEMBERED = 600_000
# Links up to which a slice is spelled out.
SHORT_SLICE = 64
# Documents that ask together for the counts of their links.
BLOCK_ROWS = 2048

FIELDS = [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
          ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))]


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1
    characters stand for themselves, all other bytes for the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


def align_tokens(a_ids: list[int], a_sizes: Iterable[int], b_ids: list[int], b_sizes: Iterable[int]) -> list[tuple[list[int], list[int]]]:
    """Groups of ids that cover the same bytes; both lists must cover the same number of bytes."""
    a_ends = {end: k for k, end in enumerate(accumulate(a_sizes), 1)}
    b_ends = {end: k for k, end in enumerate(accumulate(b_sizes), 1)}
    groups, a_from, b_from = [], 0, 0
    for end in sorted(a_ends.keys() & b_ends.keys()):
        groups.append((a_ids[a_from:a_ends[end]], b_ids[b_from:b_ends[end]]))
        a_from, b_from = a_ends[end], b_ends[end]
    return groups


def count_links(groups: list[tuple[list[int], list[int]]]) -> dict[int, int]:
    """How often each pair of ids is linked; a pair has the first id in its upper 32 bits."""
    links: dict[int, int] = {}
    for left, right in groups:
        if len(left) * len(right) <= SHORT_SLICE:
            for a in left:
                for b in right:
                    pair = a << 32 | b
                    links[pair] = links.get(pair, 0) + 1
        else:
            # A long slice repeats few ids; their times give its links without spelling out each one.
            in_right = Counter(right)
            for a, n in Counter(left).items():
                for b, m in in_right.items():
                    pair = a << 32 | b
                    links[pair] = links.get(pair, 0) + n * m
    return links


def _between(ids: list[int], mark: int, lead: int) -> list[list[int]]:
    """Runs of ids after each ``mark``, without the first ``lead`` ids of each."""
    at = [k for k, found in enumerate(ids) if found == mark]
    return [ids[start + 1 + lead:end] for start, end in zip(at, [*at[1:], len(ids)], strict=True)]


class Aligner:
    """Aligns whole texts, remembering the pieces between places that no token crosses."""

    def __init__(self, tokenizer_json: str, piece_model: bytes, remembered: int = REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self._first = Tokenizer.from_str(tokenizer_json)
        self._first.encode_special_tokens = True
        value = _byte_values()
        entries = {k: bytes(value[c] for c in entry) if all(c in value for c in entry) else entry.encode()
                             for entry, k in self._first.get_vocab(with_added_tokens=True).items()}
        self._first_bytes = [entries.get(k, b"") for k in range(max(entries) + 1)]
        self._second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self._second.id_to_piece(k) for k in range(self._second.get_piece_size())]
        self._second_bytes = [bytes([int(p[3:5], 16)]) if self._second.is_byte(k) else p.replace(_SPACE, " ").encode()
                              for k, p in enumerate(pieces)]
        self._first_names, self._second_names = list(map(str, range(len(self._first_bytes)))), list(map(str, range(len(pieces))))
        self._first_sizes, self._second_sizes = list(map(len, self._first_bytes)), list(map(len, self._second_bytes))
        before = json.loads(tokenizer_json).get("pre_tokenizer") or {}
        plain = [p for k, p in enumerate(pieces) if not (self._second.is_byte(k) or self._second.is_control(k) or self._second.is_unknown(k))]
        self._in_pieces = (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
                           and not any(b == _SPACE != a and not a.isspace() or b in _MARK and a.isalpha()
                                   for p in plain for a, b in zip(p, p[1:], strict=False)))
        self._lead = len(self._second.encode("a"))
        ends = self._first.encode("\n", add_special_tokens=False).ids, self._second.encode("a\n")[self._lead:]
        self._in_pieces &= all(len(end) == 1 for end in ends) and not any("\n" in p for p in plain)
        self._line_ends = [end[0] for end in ends]
        self._remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._groups: list[str] = []
        # Per piece: whether both tokenizers keep its bytes, tokens of each, groups, links, distinct pairs, and where these start.
        self._counts = array("q")
        self._pairs, self._times = array("q"), array("q")

    def _lines(self, pieces: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each piece by both tokenizers, from one text with a piece on each line."""
        firsts = self._first.encode("\n" + "\n".join(pieces), add_special_tokens=False).ids
        # The letter before a piece stands for the text before it; without it, the second tokenizer might add a space.
        seconds = self._second.encode("\na" + "\na".join(pieces))
        return _between(firsts, self._line_ends[0], 0), _between(seconds, self._line_ends[1], self._lead)

    def _learn(self, pieces: list[str]) -> None:
        odd = [p for p in pieces if _OTHER_SPACE.search(p)]
        plain = [p for p in pieces if not _OTHER_SPACE.search(p)] if self._in_pieces else []
        encoded = [(plain, *self._lines(plain))] if plain else []
        for p in odd if self._in_pieces else pieces:
            encoded.append(([p], [self._first.encode(p, add_special_tokens=False).ids], [self._second.encode("a" + p)[self._lead:]]))
        name_a, name_b, size_a, size_b = self._first_names, self._second_names, self._first_sizes, self._second_sizes
        for piece, a, b in chain.from_iterable(zip(*e, strict=True) for e in encoded):
            same = b"".join([self._first_bytes[k] for k in a]) == b"".join([self._second_bytes[k] for k in b]) == piece.encode()
            groups = align_tokens(a, [size_a[k] for k in a], b, [size_b[k] for k in b])
            links = count_links(groups)
            self._known[piece] = len(self._groups)
            self._groups.append(";".join([f"{','.join([name_a[k] for k in left])}|{','.join([name_b[k] for k in right])}" for left, right in groups]))
            self._counts.extend((same, len(a), len(b), len(groups), sum(links.values()), len(links), len(self._pairs)))
            self._pairs.extend(links)
            self._times.extend(links.values())

    def align(self, text: bytes | None) -> tuple:
        """Values for ``FIELDS``: sizes, groups as text, and distinct linked pairs with how often each is linked."""
        nothing = (0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64))
        if not text:
            return nothing
        whole = " " + text.decode()
        pieces = _CUT.split(whole) if self._in_pieces else [whole]
        if len(self._known) > self._remembered:
            self._forget()
        new = [p for p in set(pieces) if p not in self._known]
        if new:
            self._learn(new)
        places = [self._known[p] for p in pieces]
        distinct, n = np.unique(places, return_counts=True)
        counts = np.frombuffer(self._counts, np.int64).reshape(-1, 7)[distinct]
        if not counts[:, 0].all():
            return nothing
        sums, sizes = n @ counts[:, 1:5], counts[:, 5]
        # Places of the pairs of all pieces: each piece's run begins where its pairs are stored.
        at = np.arange(sizes.sum()) + np.repeat(counts[:, 6] - np.cumsum(sizes) + sizes, sizes)
        pairs, same = np.unique(np.frombuffer(self._pairs, np.int64)[at], return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, same, np.frombuffer(self._times, np.int64)[at] * np.repeat(n, sizes))
        return (*sums.tolist(), ";".join([self._groups[k] for k in places]), pairs, total)


def align_texts(docs: DataFrame, tokenizer_json: str, piece_model: bytes, carry: list[str] | None = None) -> DataFrame:
    """Align the tokens of every whole text.

    Returns the struct ``document`` (the ``carry`` columns, all by default) and the struct
    ``found``: ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups`` (ids of both
    sides in order, as ``a1,a2|b1;a3|b2,b3``), ``pairs`` (distinct linked ids, the first one in the
    upper 32 bits) and ``times`` (how often each pair is linked).  A text that is null or
    empty, or whose bytes a tokenizer changes, has no tokens: zeros and empty values.
    """
    def prepare():
        return Aligner(tokenizer_json, piece_model).align

    return annotate_texts(docs, prepare, FIELDS, carry)


def _rate_block(columns: list[str]):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers["pair"].to_numpy())
        pair, n_docs, is_best = (answers[c].to_numpy()[order] for c in ("pair", "n_docs", "is_best"))
        lists = docs["pairs"].combine_chunks(), docs["times"].combine_chunks()
        place = np.searchsorted(pair, lists[0].flatten().to_numpy(zero_copy_only=False))
        times = lists[1].flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(lists[0].value_lengths().to_numpy(zero_copy_only=False))

        def per_text(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])]
            return np.diff(sums).astype(np.int64)

        if not len(pair):
            n_best = count_sum = np.zeros(docs.num_rows, np.int64)
        else:
            n_best, count_sum = per_text(times * is_best[place]), per_text(times * n_docs[place])
        return pa.table({**{c: docs[c] for c in columns}, "n_best": n_best, "count_sum": count_sum})

    return run


def rate_links(aligned: DataFrame, folder: RunFolder) -> DataFrame:
    """Judge the links of each document by how common they are across all of ``aligned``.

    ``aligned`` has ``pairs`` and ``times`` as :func:`align_texts` gives them.  The count of a pair
    is the number of rows that hold it.  Adds ``n_best``, the links whose count is the highest
    of all pairs with the same first id, and ``count_sum``, the counts added up over all links;
    ``pairs`` and ``times`` are left out.  Documents ask in blocks, so a pair travels once for
    each block that holds it and no task needs all counts.
    """
    docs = folder.keep(aligned.withColumn("block", F.expr(f"monotonically_increasing_id() div {BLOCK_ROWS}")), "aligned")
    held = folder.keep(docs.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n")), "block-pairs")
    same_first = Window.partitionBy(F.shiftright("pair", 32))
    counts = folder.keep(held.groupBy("pair").agg(F.sum("n").alias("n_docs"))
                         .withColumn("is_best", (F.col("n_docs") == F.max("n_docs").over(same_first)).cast("long")), "pair-counts")
    answers = held.join(counts, "pair").select("block", "pair", "n_docs", "is_best")
    columns = [c for c in aligned.columns if c not in ("pairs", "times")]
    schema = StructType([aligned.schema[c] for c in columns]).add("n_best", "long").add("count_sum", "long")
    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_rate_block(columns), schema)
