"""Score texts for toxicity with a learned, weighted lexicon.

Texts are folded first: look-alike letters and digits used as letters become one
form.  One Aho-Corasick automaton then finds lexicon entries (whole words, or word
beginnings that cover inflected forms) and exception phrases, which cancel the
entries inside them.  The weights found, in total and in relation to the length of
the text, give the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexidrift.llm.annotate import annotate_texts
from lexidrift.llm.storage import RunFolder
from lexidrift.llm.words import text_column

# Cyrillic and Greek letters and digits that stand in for Latin letters.  i and l fold together, as 1
# replaces either.
_LOOKALIKES = {
    "a": "аαɑ4", "b": "Ьвβ8", "c": "сϲ", "d": "ԁɗ", "e": "еεҽ3", "g": "ɡց", "h": "һнη", "i": "іιıӏl1", "j": "јϳ",
    "k": "кκ", "m": "мϻ", "n": "ոп", "o": "оοօ0", "p": "рρ", "q": "ԛ", "r": "гɾ", "s": "ѕꜱ5", "t": "тτ7", "u": "υս",
    "v": "νѵ", "w": "ԝωѡ", "x": "хχ", "y": "уүγ", "z": "ᴢʐ",
}
# Signs count as letters only inside a word; elsewhere they are punctuation.
_SIGNS = {"@": "a", "$": "s", "!": "i"}
_INNER_SIGN = re.compile(r"(?<=\w)[@$!](?=\w)")
_FOLD = str.maketrans({c: latin for latin, others in _LOOKALIKES.items() for c in {*others, *others.upper()} if len(c) == 1})
_GAPS = re.compile(r"[\W_]+")

PREFIX_LENGTHS = (4, 5, 6)
# Evidence for a lexicon entry: signed log-likelihood ratio, and share of toxic texts among those that hold it.
MIN_EVIDENCE = 20.0
MIN_SHARE = 0.8
# Labelled texts to learn from.
FIT_ROWS = 30_000


def fold(text: bytes | None) -> str:
    """Lower-cased words with look-alikes folded, one space around each."""
    if not text:
        return " "
    words = _INNER_SIGN.sub(lambda m: _SIGNS[m[0]], text.decode("utf-8", "replace").lower())
    words = _GAPS.sub(" ", words.translate(_FOLD))
    return f" {words.strip()} "


def entries_of(folded: str) -> set[str]:
    """Candidate lexicon entries of a text: `` word `` for whole words, `` begin`` for word beginnings."""
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in PREFIX_LENGTHS if len(w) > n}


@dataclass
class ToxicityModel:
    """Lexicon weights, exception phrases and the curve that turns evidence into a score."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    curve: tuple[float, float, float] = (-3.0, 1.0, 1.0)
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self):
        return {**self.__dict__, "_automaton": None}

    def automaton(self):
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for entry, weight in self.weights.items():
                self._automaton.add_word(entry, (len(entry), weight))
            for phrase in self.exceptions:
                self._automaton.add_word(phrase, (len(phrase), None))
            if len(self._automaton):
                self._automaton.make_automaton()
        return self._automaton

    def matches(self, folded: str) -> dict[int, float]:
        """Weight by start of word; the heaviest entry of a word counts, unless an exception phrase covers it."""
        found: dict[int, float] = {}
        covered: list[tuple[int, int]] = []
        automaton = self.automaton()
        for end, (length, weight) in automaton.iter(folded) if len(automaton) else ():
            start = end - length + 1
            if weight is None:
                covered.append((start, end))
            else:
                found[start] = max(weight, found.get(start, 0.0))
        for a, b in covered:
            for start in [s for s in found if a <= s < b]:
                del found[start]
        return found

    def evidence(self, folded: str) -> tuple[float, float]:
        """Total weight, and weight per word, both on a log scale."""
        total = sum(self.matches(folded).values())
        return math.log1p(total), math.log1p(100 * total / max(1, folded.count(" ") - 1))

    def score(self, text: bytes | None) -> float:
        total, dense = self.evidence(fold(text))
        a, b, c = self.curve
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * total + c * dense))))


def _count(found_in: Callable[[str], set[str]]):
    """Per batch, count toxic and clean texts that hold each entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (Counter(), Counter())
            for toxic, text in zip(batch.column("toxic").to_pylist(), text_column(batch), strict=True):
                counts[bool(toxic)].update(found_in(fold(text)))
            entries = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_pydict({
                "entry": pa.array(entries, pa.string()), "toxic": pa.array([counts[1][e] for e in entries], pa.int64()),
                "clean": pa.array([counts[0][e] for e in entries], pa.int64())})

    return run


def _phrases_around(model: ToxicityModel) -> Callable[[str], set[str]]:
    """Two-word phrases with a lexicon match in them."""
    def run(folded: str) -> set[str]:
        phrases = set()
        for start in model.matches(folded):
            end = folded.index(" ", start + 1)
            after = folded.find(" ", end + 1)
            if after > 0:
                phrases.add(folded[start:after + 1])
            if start > 0:
                phrases.add(folded[folded.rindex(" ", 0, start):end + 1])
        return phrases

    return run


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta)), x.T @ (y - p) - ridge * beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn a model from ``labelled`` (``text``, ``toxic`` 0 or 1; other rows are ignored).

    Entries with strong evidence for toxic texts form the lexicon.  Two-word phrases with an entry in them that occur almost only in clean
    texts become exceptions.  The rows to learn from should be of a bounded number, as
    ``learnable_labels`` makes them: the curve is fitted on the driver, from three numbers a
    row.  Without toxic rows the lexicon is empty and every text gets the same low score.
    """
    folder = RunFolder(labelled.sparkSession, "toxicity")
    rows = folder.keep(labelled.select(F.col("text").cast("string"), F.col("toxic").cast("int"))
                       .filter("toxic in (0, 1)"), "labelled")
    totals = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    toxic_rows, clean_rows = totals[0], totals[1] - totals[0]
    if not toxic_rows or not clean_rows:
        return ToxicityModel({})
    base = toxic_rows / (toxic_rows + clean_rows)

    def counted(found_in):
        return (rows.mapInArrow(_count(found_in), "entry string, toxic long, clean long")
                .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))

    share = F.expr("toxic / (toxic + clean)")
    evidence = 2 * (F.col("toxic") * F.log(share / base)
                    + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0))
    strong = (counted(entries_of).filter((share >= MIN_SHARE) & (share > base)).withColumn("evidence", evidence)
              .filter(F.col("evidence") >= MIN_EVIDENCE).select("entry", "toxic", "clean").collect())
    weights = {r["entry"]: math.log((r["toxic"] + 0.5) / (toxic_rows + 1)) - math.log((r["clean"] + 0.5) / (clean_rows + 1))
               for r in strong}
    model = ToxicityModel({entry: weight for entry, weight in weights.items() if weight > 0})
    harmless = (counted(_phrases_around(model)).filter((F.col("clean") >= 3) & (share < base / 2)).select("entry").collect())
    model.exceptions = frozenset(r["entry"] for r in harmless)

    def prepare():
        return lambda text: model.evidence(fold(text))

    fitted = np.array(annotate_texts(rows, prepare, [("total", pa.float64()), ("dense", pa.float64())], ["toxic"])
                      .select("document.toxic", "found.total", "found.dense").toPandas(), float)
    model.curve = tuple(float(b) for b in _logistic(fitted[:, 1:], fitted[:, 0]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, carry: list[str] | None = None) -> DataFrame:
    """Score every whole text from 0 to 1 (higher: more likely toxic).

    Returns the struct ``document`` (the ``carry`` columns, all by default) and
    ``score``.  Null and empty texts hold no lexicon entry and get the lowest score.
    """
    def prepare():
        return lambda text: (model.score(text),)

    return annotate_texts(docs, prepare, [("score", pa.float64())], carry).select("document", "found.score")


def learnable_labels(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """Labelled texts to learn from: at most ``rows``, chosen by hash.  A third of all ids, by checksum, is held out."""
    known = (labels.filter("toxic in (0, 1)").select("doc_id", "toxic").filter(~is_held_out(F.col("doc_id")))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")


def is_held_out(doc_id):
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))
