"""Scoring tokens and posts against the base lexicon, alone or blended with a learned one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexidrift.functions.tags import COMPARATIVE_TAGS, DEGREE_TAGS, PLURAL_NOUN_TAGS, SUPERLATIVE_TAGS

SCORED_COLUMNS = ["post_id", "period", "gold", "reject_reason", "n_hits", "score", "pred"]

# Labels: the given classes and the lexicon's extra 'no hit' label.
NEGATIVE, NEUTRAL, POSITIVE, NO_HIT = 0, 2, 4, 5


def _fallback_allowed() -> Column:
    cls, tag = F.col("pos_class"), F.col("tag")
    return (
        (cls.isin("a", "r") & tag.isin(*DEGREE_TAGS))
        | (cls == "v")
        | ((cls == "n") & tag.isin(*PLURAL_NOUN_TAGS))
    )


def base_scores(tokens: DataFrame, base_lexicon: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Add ``base``: the lexicon score of ``(word, pos_class)``, else of its base form.

    The base form is used for degree adjectives and adverbs, every verb and
    plural nouns, and only for pairs listed in ``lemmas`` (whose lemma differs
    from the word).  No boost or flip is applied yet.
    """
    direct = base_lexicon.select("word", "pos_class", F.col("score").alias("_s1"))
    via = base_lexicon.select(F.col("word").alias("lemma"), "pos_class", F.col("score").alias("_s2"))
    j = (
        tokens.join(direct, ["word", "pos_class"], "left")
        .join(lemmas.select("word", "pos_class", "lemma"), ["word", "pos_class"], "left")
        .join(via, ["lemma", "pos_class"], "left")
    )
    return j.withColumn("base", F.coalesce(F.col("_s1"), F.when(_fallback_allowed(), F.col("_s2")))).drop(
        "_s1", "_s2", "lemma"
    )


def adjust(value: Column, comparative: float = 1.1, superlative: float = 1.2) -> Column:
    """Degree boost for adjectives and adverbs, sign flip for negated verbs and nouns."""
    cls, tag = F.col("pos_class"), F.col("tag")
    boost = (
        F.when(tag.isin(*COMPARATIVE_TAGS), F.lit(comparative))
        .when(tag.isin(*SUPERLATIVE_TAGS), F.lit(superlative))
        .otherwise(F.lit(1.0))
    )
    return (
        F.when(cls.isin("a", "r"), value * boost)
        .when(cls.isin("v", "n"), F.when(F.col("negated"), -value).otherwise(value))
        .otherwise(value)
    )


def score_tokens(final: DataFrame, base_lexicon: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Each final token's score: base score with degree boost or negation flip; null if unknown."""
    scored = base_scores(final, base_lexicon, lemmas)
    score = F.when(F.col("pos_class").isin("a", "r", "v", "n"), adjust(F.col("base")))
    return scored.withColumn("score", score).drop("base")


def label_of(mean: Column, decimals: int = 9) -> Column:
    """4 above zero, 0 below, 2 at exactly zero after rounding, 5 with no hit."""
    r = F.round(mean, decimals)
    return (
        F.when(mean.isNull(), F.lit(NO_HIT))
        .when(r > 0, F.lit(POSITIVE))
        .when(r < 0, F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )


def score_posts(reasons: DataFrame, token_scores: DataFrame, decimals: int = 9) -> DataFrame:
    """Every gated post with the mean of its hits and its label; rejected posts get 5.

    ``reasons`` is one row per post (``post_id, period, gold, reject_reason``);
    the per-post aggregate and the join both keep the ``post_id`` partitioning.
    """
    per_post = token_scores.groupBy("post_id").agg(
        F.count("score").alias("_hits"), F.avg("score").alias("_mean")
    )
    j = reasons.join(per_post, "post_id", "left")
    accepted = F.col("reject_reason").isNull()
    hits = F.when(accepted, F.coalesce("_hits", F.lit(0))).otherwise(F.lit(0)).cast("int")
    mean = F.when(accepted & (F.col("_hits") > 0), F.col("_mean"))
    return j.select(
        "post_id", "period", "gold", "reject_reason", hits.alias("n_hits"), mean.alias("score"),
        label_of(mean, decimals).alias("pred"),
    )


def enriched_token_scores(final: DataFrame, base_lexicon: DataFrame, lemmas: DataFrame,
                          learned: DataFrame, alpha: float = 0.5) -> DataFrame:
    """Final tokens scored with base and learned scores blended.

    ``learned`` holds ``period, word, score``: the lexicon that applies to
    posts of that period.  With ``b`` the base score and ``l`` the learned one
    (0 when absent), the token takes ``l`` if ``b`` is 0, ``b`` if ``l`` is 0,
    else ``alpha*b + (1-alpha)*l``; boost and flip then apply.  A token is a
    hit if either lexicon knows it, class 'other' included.
    """
    return blend_scores(base_scores(final, base_lexicon, lemmas), learned, alpha)


def blend_scores(with_base: DataFrame, learned: DataFrame, alpha: float = 0.5) -> DataFrame:
    """Blend tokens' ``base`` score with ``learned`` (``period, word, score``); see :func:`enriched_token_scores`."""
    learn = learned.select("period", "word", F.col("score").alias("_l"))
    j = with_base.join(learn, ["period", "word"], "left")
    b = F.coalesce(F.col("base"), F.lit(0.0))
    lv = F.coalesce(F.col("_l"), F.lit(0.0))
    t = F.when(b == 0, lv).when(lv == 0, b).otherwise(F.lit(alpha) * b + F.lit(1 - alpha) * lv)
    hit = F.col("base").isNotNull() | F.col("_l").isNotNull()
    return j.withColumn("score", F.when(hit, adjust(t))).drop("base", "_l")


def score_posts_enriched(reasons: DataFrame, final: DataFrame, base_lexicon: DataFrame,
                         lemmas: DataFrame, learned: DataFrame, alpha: float = 0.5,
                         decimals: int = 9) -> DataFrame:
    """Posts scored as :func:`score_posts` does, with tokens scored by :func:`enriched_token_scores`."""
    tokens = enriched_token_scores(final, base_lexicon, lemmas, learned, alpha)
    return score_posts(reasons, tokens, decimals)
