"""Tell the language of texts, also of texts that mix several.

Each word is scored for each language by its letter groups, counted in texts of known
language.  Only languages that are written in the word's script are candidates.  The best
labelling of all words of a text, where every change of language costs a penalty, gives
spans of one language each (Viterbi); the text has the language of most of its letters.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexidrift.llm.annotate import annotate_texts
from lexidrift.llm.storage import RunFolder
from lexidrift.llm.words import alphanumeric_words, text_column

UNKNOWN = "und"
# Texts of each language to learn from.
FIT_TEXTS = 2000
# Letter groups are counted in 2 ** BUCKET_BITS buckets, by hash.
BUCKET_BITS = 16
GROUP_SIZES = (1, 2, 3, 4, 5)
# Evidence, in nats, that a change of language has to bring.
SWITCH_PENALTY = 20.0
# Weight of one letter group; the groups of a word overlap, so they are not independent.
GROUP_WEIGHT = 0.25
# Share of a language's letters from which it counts as written in a script.
SCRIPT_SHARE = 0.01
REMEMBERED_WORDS = 300_000

# First code points of the main scripts and of the ranges between them (Unicode blocks).
_SCRIPTS = [(0x0, "latin"), (0x250, "other"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"), (0x590, "hebrew"), (0x600, "arabic"),
            (0x700, "other"), (0x750, "arabic"), (0x780, "other"), (0x900, "devanagari"), (0x980, "bengali"), (0xA00, "gurmukhi"), (0xA80, "gujarati"),
            (0xB00, "oriya"), (0xB80, "tamil"), (0xC00, "telugu"), (0xC80, "kannada"), (0xD00, "malayalam"), (0xD80, "sinhala"), (0xE00, "thai"),
            (0xE80, "lao"), (0xF00, "tibetan"), (0x1000, "burmese"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"),
            (0x1780, "khmer"), (0x1800, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"),
            (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x32000, "other")]
_STARTS = [start for start, _ in _SCRIPTS]


def letters_of(word: bytes) -> str:
    text = word.decode()
    return (text if text.isalpha() else "".join([c for c in text if c.isalpha()])).lower()


def script_of(letters: str) -> str:
    """The script of most letters of a word."""
    if letters.isascii() or max(letters) < "\u0250":
        return "latin"
    return Counter(_SCRIPTS[bisect_right(_STARTS, ord(c)) - 1][1] for c in letters).most_common(1)[0][0]


def letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the letter groups of all words, and the place of the word that each belongs to."""
    codes = np.frombuffer("".join([f"^{word}$" for word in words]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    hashes, buckets, places = np.zeros(len(codes) + 1, np.uint64), [], []
    for size in range(1, max(GROUP_SIZES) + 1):
        hashes = hashes[:-1] * np.uint64(0x100000001B3) + codes[size - 1:]
        inside = word[:len(hashes)] == word[size - 1:]
        if size in GROUP_SIZES:
            buckets.append((hashes[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS))
            places.append(word[:len(hashes)][inside])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(places)


def _count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter groups and scripts by language; scripts have no bucket."""
    for batch in batches:
        words: dict[str, Counter] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), text_column(batch), strict=True):
            words.setdefault(lang, Counter()).update(alphanumeric_words(text))
        for lang, own in words.items():
            known = [(letters, n) for letters, n in ((letters_of(word), n) for word, n in own.items()) if letters]
            groups, scripts = np.zeros(0), Counter()
            if known:
                buckets, places = letter_groups([letters for letters, _ in known])
                groups = np.bincount(buckets, np.array([n for _, n in known])[places]).astype(np.int64)
            for letters, n in known:
                scripts[script_of(letters)] += n * len(letters)
            at = np.flatnonzero(groups)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * (len(at) + len(scripts)), pa.string()), "bucket": pa.array([*at.tolist(), *[None] * len(scripts)], pa.int32()),
                "script": pa.array([*[None] * len(at), *scripts], pa.string()), "n": pa.array([*groups[at].tolist(), *scripts.values()], pa.int64())})


@dataclass
class LanguageModel:
    """Log chances of letter groups (one row per bucket) and the scripts of each language."""

    languages: list[str]
    chances: np.ndarray
    scripts: dict[str, np.ndarray]
    _known: dict[bytes, int] = field(default_factory=dict, repr=False)
    _scores: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "_known": {}, "_scores": None}

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Per word its score for each language and its number of letters; without letters all are 0."""
        letters = [letters_of(word) for word in words]
        buckets, places = letter_groups(letters)
        found = [np.bincount(places, self.chances[buckets, k], len(words)) * GROUP_WEIGHT for k in range(len(self.languages))]
        scores = np.column_stack([*found, [len(own) for own in letters]])
        for k, own in enumerate(letters):
            candidates = self.scripts.get(script_of(own)) if own else None
            if candidates is None:
                # No language is written like this, so the word says nothing about the language.
                scores[k, :-1] = 0.0
            elif not candidates.all():
                scores[k, :-1][~candidates] = scores[k, :-1][candidates].min() - 2 * SWITCH_PENALTY
        return scores

    def _look_up(self, words: list[bytes]) -> np.ndarray:
        if self._scores is None or len(self._known) > REMEMBERED_WORDS:
            self._known, self._scores = {}, np.zeros((1024, len(self.languages) + 1))
        new = [w for w in set(words) if w not in self._known]
        if new:
            start, end = len(self._known), len(self._known) + len(new)
            if end > len(self._scores):
                self._scores = np.concatenate([self._scores[:start], np.zeros((end, self._scores.shape[1]))])
            self._scores[start:end] = self.word_scores(new)
            self._known.update(zip(new, range(start, end), strict=True))
        return self._scores[np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))]

    def judge(self, text: bytes | None) -> tuple[str, float, list[dict]]:
        """Language, certainty and spans of a text."""
        words = alphanumeric_words(text)
        if not words or not self.languages:
            return UNKNOWN, 0.0, []
        found = self._look_up(words)
        scores, letters = found[:, :-1], found[:, -1]
        if not letters.any():
            return UNKNOWN, 0.0, []
        path = label_words(scores, SWITCH_PENALTY)
        shares = np.bincount(path, letters, len(self.languages)) / letters.sum()
        best = int(shares.argmax())
        starts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist()]
        spans = [{"lang": self.languages[path[a]], "first_word": a, "n_words": b - a} for a, b in zip(starts, [*starts[1:], len(words)], strict=True)]
        # Words of the language's own spans, against the language that fits them second best.
        own = scores[path == best].sum(axis=0)
        others = np.delete(own, best)
        lead = own[best] - others.max() if len(others) else np.inf
        return self.languages[best], float(shares[best] / (1 + np.exp(-max(lead, 0.0)))), spans


def label_words(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The labels with the highest total score, where each change of label costs ``penalty`` (Viterbi)."""
    best = int(scores.sum(axis=0).argmax())
    # If no stretch of words gains half a penalty with another label, changes never pay.
    gains = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores - scores[:, [best]], axis=0)])
    if (gains - np.minimum.accumulate(gains, axis=0)).max() <= penalty / 2:
        return np.full(len(scores), best)
    # There are few labels, so plain lists are faster here than arrays.
    labels = range(scores.shape[1])
    total, cames = [0.0] * len(labels), []
    for row in scores.tolist():
        highest = max(total)
        changed, top = highest - penalty, total.index(highest)
        cames.append([top if t < changed else k for k, t in zip(labels, total, strict=True)])
        total = [(changed if t < changed else t) + s for t, s in zip(total, row, strict=True)]
    at, path = total.index(max(total)), []
    for came in reversed(cames):
        path.append(at)
        at = came[at]
    return np.array(path[::-1])


def fit_languages(labelled: DataFrame, texts: int = FIT_TEXTS) -> LanguageModel:
    """Learn a model from ``labelled`` (``doc_id``, ``text``, ``lang``).

    At most ``texts`` whole texts of each language are read, chosen by hash.  Rows without a
    language are left out; without any labelled row the model knows no language.
    """
    known = labelled.filter("lang is not null and text is not null").select(F.col("lang").cast("string"), F.col("text").cast("string"), "doc_id")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # Only ids travel to choose; there are at most ``texts`` of them for each language.
    ids = known.select("lang", "doc_id").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= texts).select("lang", "doc_id").distinct()
    chosen = known.join(ids, ["lang", "doc_id"], "left_semi").select("lang", "text")
    counted = RunFolder(labelled.sparkSession, "language-id").keep(
        chosen.mapInArrow(_count_groups, "lang string, bucket int, script string, n long").groupBy("lang", "bucket", "script").agg(F.sum("n").alias("n")),
        "letter-groups").toPandas()
    languages = sorted(counted["lang"].unique())
    place = counted["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy(np.int64)
    groups = counted["bucket"].notna().to_numpy()
    counts = np.zeros((1 << BUCKET_BITS, len(languages)))
    counts[counted["bucket"][groups].to_numpy(np.int64), place[groups]] = counted["n"][groups]
    chances = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * len(counts))).astype(np.float32)
    written: dict[str, np.ndarray] = {}
    for script, k, n in zip(counted["script"][~groups], place[~groups], counted["n"][~groups], strict=True):
        written.setdefault(script, np.zeros(len(languages)))[k] += n
    letters = sum(written.values()) if written else np.zeros(len(languages))
    scripts = {script: n >= SCRIPT_SHARE * letters for script, n in written.items()}
    return LanguageModel(languages, chances, {script: usual for script, usual in scripts.items() if usual.any()})


def label_languages(docs: DataFrame, model: LanguageModel, carry: list[str] | None = None) -> DataFrame:
    """Label every whole text.

    Returns the struct ``document`` (the ``carry`` columns, all by default) and the struct
    ``found``: ``lang_pred``, ``score`` (0 to 1: how sure) and ``spans`` of one language each
    (``lang``, ``first_word``, ``n_words``).  A text that is null or has no letter is ``und`` with
    score 0 and no spans.
    """
    def prepare():
        return model.judge

    span = pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])
    return annotate_texts(docs, prepare, [("lang_pred", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))], carry)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all ids, by checksum, is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
