"""Scan documents for licence notices with ordered signature rules.

A text is read as lower-cased words.  A rule runs only on a text
that holds its keyword.  Of detections that overlap, one that lies inside another of the same
or a higher priority is suppressed.  Base phrases are rules of their own that are
never suppressed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from lexidrift.llm.annotate import annotate_texts
from lexidrift.llm.license_rules import SIGNATURES
from lexidrift.llm.words import alphanumeric_words

BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Parts of words that occur in so many texts that they make poor keywords.
_COMMON = frozenset("the of and or to for in is by with this use any version license public software free open "
                    "general not as new on be".split())


@dataclass(frozen=True)
class Rule:
    label: str
    pattern: re.Pattern
    priority: int
    base: bool = False


@dataclass(frozen=True)
class Detection:
    start: int
    end: int
    rule: Rule


def keyword(pattern: str) -> bytes:
    """The longest run of letters that every text matching the pattern holds."""
    # Groups, sets, repeats and optional characters prove nothing.
    sure = re.sub(r"\((?:[^()]|\([^()]*\))*\)\??|\[[^]]*\]|\.\{[^}]*\}|\\?.\?", "|", pattern)
    runs = re.findall(r"[a-z0-9]+", sure)
    return max((w for w in runs if w not in _COMMON), key=len, default=max(runs, key=len)).encode()


def compiled_rules(signatures: str = SIGNATURES, base: dict[str, str] = BASE_PHRASES) -> dict[bytes, list[Rule]]:
    """Rules by keyword."""
    rules: dict[bytes, list[Rule]] = {}

    def add(label: str, pattern: str, priority: int, is_base: bool) -> None:
        # The look-ahead finds occurrences that overlap each other.
        whole = re.compile(rb"(?<![^ ])(?=(" + pattern.encode() + rb")(?![^ ]))")
        rules.setdefault(keyword(pattern), []).append(Rule(label, whole, priority, is_base))

    for phrase, label in base.items():
        add(label, re.escape(phrase).replace(r"\ ", " "), 1 << 30, True)
    lines = [line.split(" | ", 1) for line in signatures.strip().splitlines()]
    for priority, (label, patterns) in enumerate(lines):
        for pattern in patterns.split("; "):
            add(label.strip(), pattern.strip(), priority, False)
    return rules


def detect(words: list[bytes], rules: dict[bytes, list[Rule]]) -> list[Detection]:
    """All detections that survive suppression, in order of place; positions count words."""
    text = b" ".join(words)
    wanted = [rule for key, gated in rules.items() if key in text for rule in gated]
    found = []
    for rule in wanted:
        for match in rule.pattern.finditer(text):
            start = text.count(b" ", 0, match.start())
            found.append(Detection(start, start + match[1].count(b" ") + 1, rule))
    found.sort(key=lambda d: (d.rule.priority, d.start - d.end, d.start))
    kept: list[Detection] = []
    for d in found:
        if d.rule.base or not any(k.start <= d.start and d.end <= k.end for k in kept if not k.rule.base):
            kept.append(d)
    return sorted(kept, key=lambda d: (d.start, d.end, d.rule.priority))


def confidence(detections: Iterable[Detection]) -> float:
    """How sure it is that a text carries a licence notice, 0 to 1: longer signatures weigh more."""
    doubt = 1.0
    for length in {(d.start, d.end): d.end - d.start for d in detections}.values():
        doubt *= 1.0 - length / (length + 2.0)
    return 1.0 - doubt


_DETECTIONS = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))


def scan_licenses(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Find licence notices in every whole text.

    Returns the struct ``document`` (the ``carry`` columns, all by default) and the
    struct ``found``: ``n_words``; ``detections`` (label, word range with the end
    excluded, whether it is a base phrase); ``n_base``, ``first_word`` and ``last_word``
    (count, first and last start of base phrases); ``base_labels`` and ``labels``
    (distinct, sorted, comma-joined); ``score``.  Null and empty texts have no words,
    no labels and score 0.
    """
    def prepare():
        rules = compiled_rules()

        def scan(text: bytes | None) -> tuple:
            words = alphanumeric_words(text)
            found = detect(words, rules)
            base = [d for d in found if d.rule.base]
            starts = [d.start for d in base]
            return (len(words), [{"label": d.rule.label, "start": d.start, "end": d.end, "base": d.rule.base} for d in found],
                    len(base), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted({d.rule.label for d in base})), ",".join(sorted({d.rule.label for d in found})),
                    confidence(found))

        return scan

    long, text = pa.int64(), pa.string()
    return annotate_texts(docs, prepare, [
        ("n_words", long), ("detections", _DETECTIONS), ("n_base", long), ("first_word", long), ("last_word", long),
        ("base_labels", text), ("labels", text), ("score", pa.float64())], carry)
