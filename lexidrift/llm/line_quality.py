"""Keep documents that consist mostly of content lines.

A linear-chain conditional random field labels the lines of a text as content or
boilerplate: each line brings evidence from its own looks, and neighbouring lines
tend to share a label.  Viterbi decoding finds the best labelling of the whole
text.  Simple counts (repeated lines, repeated passages, symbols) are reported too,
and fail a text on their own if it is too short or repeats itself too much.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexidrift.llm.annotate import annotate_texts

_SPACE = b" \t\n\r\x0b\x0c"
_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(0x41, 0x5B))
_DIGITS = b"0123456789"
_PUNCTUATION = b"!\"'()+,-./:;=?@[\\]^_`{}~"

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Share of words in content lines from which a text is kept.
MIN_CONTENT = 0.5
FIT_DOCUMENTS = 1500
CONTENT = 1


def line_features(line: bytes, words: Sequence[bytes], seen: bool) -> tuple[float, ...]:
    """What a line looks like: a constant, then shares and flags from 0 to 1."""
    size, count = max(1, len(line)), max(1, len(words))
    return (
        1.0,
        min(1.0, len(words) / 20),
        float(len(words) <= 2),
        (len(line) - len(line.translate(None, _SYMBOLS))) / size * 4,
        (len(line) - len(line.translate(None, _UPPER))) / size,
        (len(line) - len(line.translate(None, _DIGITS))) / size,
        (len(line) - len(line.translate(None, _PUNCTUATION))) / size * 4,
        1.0 - len(set(words)) / count,
        sum(map(bytes.__eq__, words, words[1:])) / count,
        float(line[-1:] in (b".", b"!", b"?")),
        float(b"!!" in line),
        float(seen),
    )


N_FEATURES = len(line_features(b"", [], False))


@dataclass(frozen=True)
class LineModel:
    """``weights`` score content against boilerplate for a line; ``moves[a][b]`` scores going from label a to b."""

    weights: tuple[float, ...]
    moves: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, features: Sequence[tuple[float, ...]]) -> list[int]:
        """Viterbi: the best sequence of labels (1 content, 0 boilerplate)."""
        if not features:
            return []
        (stay0, to1), (to0, stay1) = self.moves
        back: list[tuple[int, int]] = []
        evidence = (np.array(features) @ np.array(self.weights)).tolist()
        best0, best1 = 0.0, evidence[0]
        for score in evidence[1:]:
            from0 = (0, best0 + stay0) if best0 + stay0 >= best1 + to0 else (1, best1 + to0)
            from1 = (0, best0 + to1) if best0 + to1 > best1 + stay1 else (1, best1 + stay1)
            back.append((from0[0], from1[0]))
            best0, best1 = from0[1], from1[1] + score
        labels = [int(best1 >= best0)]
        for before in reversed(back):
            labels.append(before[labels[-1]])
        return labels[::-1]


def lines_of(text: bytes | None) -> tuple[list[tuple[float, ...]], list[list[bytes]], int]:
    """Features and words of each line that has a word, and how many repeat an earlier line."""
    features, lines, seen, repeated = [], [], set(), 0
    for line in text.split(b"\n") if text else ():
        words = line.split()
        if words:
            again = line in seen
            seen.add(line)
            repeated += again
            features.append(line_features(line.rstrip(), words, again))
            lines.append(words)
    return features, lines, repeated


def repeated_words(words: list[bytes], size: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of ``size`` words that the text holds twice or more."""
    if len(words) <= size:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        windows = (windows ^ (windows >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(windows)]
    _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(count[place] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def _running_products(steps: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Products of the 2 x 2 ``steps`` of each sequence up to each line, scaled to sum 1.

    ``place`` numbers the lines of a sequence from 0.  Each pass doubles the steps that a product
    covers, so a long sequence takes few passes.
    """
    products = steps / steps.sum(axis=(1, 2), keepdims=True)
    covered = 1
    while len(late := np.flatnonzero(place >= covered)):
        joined = products[late - covered] @ products[late]
        products[late] = joined / joined.sum(axis=(1, 2), keepdims=True)
        covered *= 2
    return products


def fit_chain(sequences: list[np.ndarray], labels: list[int], rounds: int = 120, rate: float = 0.5, ridge: float = 1e-3) -> LineModel:
    """Maximise the conditional likelihood of the labels, one label for all lines of a sequence."""
    x = np.concatenate(sequences)
    sizes = np.array([len(s) for s in sequences])
    ends = np.cumsum(sizes)
    place = np.arange(len(x)) - np.repeat(ends - sizes, sizes)
    to_end = np.repeat(ends, sizes) - 1 - np.arange(len(x))
    first, later = np.flatnonzero(place == 0), np.flatnonzero(place)
    y = np.repeat(np.array(labels), sizes)
    # Rare labels weigh as much as common ones.
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    truth = np.diag([weight[later][y[later] == label].sum() for label in (0, 1)])
    w, moves = np.zeros(N_FEATURES), np.zeros((2, 2))
    speed = [np.zeros(N_FEATURES), np.zeros((2, 2))]
    seen = [np.zeros(N_FEATURES), np.zeros((2, 2))]
    for step in range(1, rounds + 1):
        chance = 1 / (1 + np.exp(-np.clip(x @ w, -100, 100)))
        emit = np.stack([1 - chance, chance], axis=1)
        steps = np.exp(moves) * emit[:, None, :]
        # Nothing comes before a first line, so both rows are its own evidence.
        steps[first] = emit[first, None, :]
        ahead = _running_products(steps, place)[:, 0]
        behind = np.ones_like(emit)
        behind[later - 1] = _running_products(steps[::-1].transpose(0, 2, 1), to_end[::-1])[::-1].sum(axis=1)[later]
        both = ahead * behind
        content = both[:, 1] / both.sum(axis=1)
        pairs = ahead[later - 1, :, None] * steps[later] * behind[later, None, :]
        pairs *= (weight[later] / pairs.sum(axis=(1, 2)))[:, None, None]
        slopes = [((y - content) * weight) @ x - ridge * w, truth - pairs.sum(axis=0) - (ridge + 1 / len(x)) * moves]
        for k, (value, slope) in enumerate(zip((w, moves), slopes, strict=True)):  # Adam
            speed[k] = 0.9 * speed[k] + 0.1 * slope
            seen[k] = 0.99 * seen[k] + 0.01 * slope ** 2
            value += rate * 0.2 * (speed[k] / (1 - 0.9 ** step)) / (np.sqrt(seen[k] / (1 - 0.99 ** step)) + 1e-8)
        # Neighbours share labels in every training sequence; without a limit that would drown the lines.
        np.clip(moves, -1.0, 1.0, out=moves)
    return LineModel(tuple(w.tolist()), tuple(map(tuple, moves.tolist())))


def fit_line_model(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS) -> LineModel:
    """Learn from labelled documents: the lines of a good one are content, those of a bad one boilerplate.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  At most ``documents`` of each kind
    are used, chosen by hash, with all their lines.  With fewer than two kinds the model calls
    every line content.
    """
    wanted = None
    for quality in (0, 1):
        some = (labels.filter(F.col("quality") == quality).select("doc_id", "quality")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
        wanted = some if wanted is None else wanted.unionByName(some)

    def prepare():
        return lambda text: (np.array(lines_of(text)[0], np.float64).tobytes(),)

    # At most 2 * documents rows, so the side with the labels is small.
    rows = annotate_texts(docs.join(F.broadcast(wanted), "doc_id"), prepare, [("lines", pa.binary())], ["doc_id", "quality"])
    found = [(r["quality"], np.frombuffer(r["lines"]).reshape(-1, N_FEATURES))
             for r in rows.select("document.quality", "found.lines", "document.doc_id").orderBy("doc_id").collect() if r["lines"]]
    if len({quality for quality, _ in found}) < 2:
        return LineModel((1.0, *[0.0] * (N_FEATURES - 1)), ((0.0, 0.0), (0.0, 0.0)))
    return fit_chain([lines for _, lines in found], [quality for quality, _ in found])


def judge_lines(docs: DataFrame, model: LineModel, carry: list[str] | None = None) -> DataFrame:
    """Label the lines of every whole text and decide whether to keep it.

    Returns the struct ``document`` (the ``carry`` columns, all by default) and the struct
    ``found``: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in windows of
    five that occur again), ``content_lines`` (numbers of content lines, counting lines with
    a word from 0), ``content_share`` (of words), ``base_failed`` and ``kept``.  Null, empty
    and blank texts have no words, so they fail.
    """
    def prepare():
        def judge(text: bytes | None) -> tuple:
            features, lines, repeated = lines_of(text)
            words = [w for line in lines for w in line]
            labels = model.decode(features)
            content = sum(len(line) for line, label in zip(lines, labels, strict=True) if label == CONTENT)
            again = repeated_words(words)
            share = content / len(words) if words else 0.0
            failed = len(words) < MIN_WORDS or 100 * again > MAX_REPEAT_PERCENT * len(words)
            return (len(words), len(text.translate(None, _SPACE + _CONTINUATION)) if text else 0,
                    len(text) - len(text.translate(None, _SYMBOLS)) if text else 0, repeated, again,
                    [k for k, label in enumerate(labels) if label == CONTENT], share, failed, not failed and share >= MIN_CONTENT)

        return judge

    long = pa.int64()
    return annotate_texts(docs, prepare, [
        ("n_words", long), ("word_chars", long), ("n_symbols", long), ("n_dup_lines", long), ("n_repeat_words", long),
        ("content_lines", pa.list_(long)), ("content_share", pa.float64()), ("base_failed", pa.bool_()), ("kept", pa.bool_())], carry)
