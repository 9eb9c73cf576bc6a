"""Thresholds of the analysis, kept together in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Numeric knobs of the pipeline.

    The defaults are the values the method is defined with:

    * ``min_dictionary_words``: a post needs this many dictionary tokens to pass
      the language gate.
    * ``min_word_length``: shorter words are dropped.
    * ``max_word_length``: optional upper bound (the bounded length variant).
    * ``min_word_count``: a word must occur this often in its month to be kept.
    * ``min_final_tokens``: posts with fewer final tokens are rejected.
    * ``negation_reach``: how many tokens after ``not`` may hold its target.
    * ``min_each_class``: a word is learned only with this many positive and
      this many negative posts.
    * ``blend_alpha``: weight of the base score when blending with a learned one.
    """

    min_dictionary_words: int = 2
    min_word_length: int = 3
    max_word_length: int | None = None
    min_word_count: int = 11
    min_final_tokens: int = 3
    negation_reach: int = 4
    min_each_class: int = 6
    blend_alpha: float = 0.5
    comparative_boost: float = 1.1
    superlative_boost: float = 1.2
    score_decimals: int = 9


DEFAULT = Thresholds()
