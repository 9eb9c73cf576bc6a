"""Dictionaries of words outside the lexicon, learned lexicons and the monthly reports.

Aggregations here group by ``(period, word)`` or coarser keys.  Every one is
written so Spark combines map-side before the shuffle (plain counts and
sums), and grouping happens in two levels where a single key could be hot:
a word that fills a third of a month's tokens still reaches the shuffle as
one partial row per map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexidrift.operators.ranking import rank_within_groups
from lexidrift.operators.scoring import NEGATIVE, NEUTRAL, NO_HIT, POSITIVE

STATS_COLUMNS = ["period", "label_source", "word", "top_tag", "n_pos", "n_neg", "n_neutral", "n_none", "n_total"]
LABEL_SOURCES = ["gold", "pred"]
_LABELS = {"n_pos": POSITIVE, "n_neg": NEGATIVE, "n_neutral": NEUTRAL, "n_none": NO_HIT}


def oov_words(token_scores: DataFrame, scored: DataFrame) -> DataFrame:
    """Final tokens of accepted posts with no lexicon score, with their post's gold and pred."""
    accepted = scored.filter(F.col("reject_reason").isNull()).select("post_id", "pred")
    return token_scores.filter(F.col("score").isNull()).join(accepted, "post_id").select(
        "post_id", "idx", "period", "word", "tag", "gold", "pred"
    )


def lexicon_words(token_scores: DataFrame, scored: DataFrame) -> DataFrame:
    """Final tokens of accepted posts that the lexicon scores (zero included), with their post's pred."""
    accepted = scored.filter(F.col("reject_reason").isNull()).select("post_id", "pred")
    return token_scores.filter(F.col("score").isNotNull()).join(accepted, "post_id").select(
        "post_id", "idx", "period", "word", "tag", "negated", "score", "pred"
    )


def _label_counts(prefix: str, count_expr) -> list[Column]:
    out = []
    for src in LABEL_SOURCES:
        for name, value in _LABELS.items():
            out.append(count_expr(F.col(src) == value).alias(f"{src}_{name}"))
    return out


def _unpivot_sources(df: DataFrame, extra: list[str]) -> DataFrame:
    """Turn ``gold_n_pos ... pred_n_none`` columns into one row per label source."""
    rows = F.array(*[
        F.struct(F.lit(src).alias("label_source"), *[F.col(f"{src}_{n}").alias(n) for n in _LABELS])
        for src in LABEL_SOURCES
    ])
    return df.select(*extra, F.explode(rows).alias("_r")).select(
        *extra[:1], "_r.label_source", *extra[1:], *[f"_r.{n}" for n in _LABELS]
    )


def _top_tags(oov: DataFrame) -> DataFrame:
    """Commonest tag of each ``(period, word)`` over all occurrences, ties to the lowest tag."""
    per_tag = oov.groupBy("period", "word", "tag").agg(F.count(F.lit(1)).alias("_n"))
    return per_tag.groupBy("period", "word").agg(F.min(F.struct((-F.col("_n")).alias("k"), "tag")).alias("_t")).select(
        "period", "word", F.col("_t.tag").alias("top_tag")
    )


def oov_token_stats(oov: DataFrame) -> DataFrame:
    """Per period, label source and unknown word: occurrences by label, total and commonest tag."""
    per_tag = oov.groupBy("period", "word", "tag").agg(
        F.count(F.lit(1)).alias("_n"), *_label_counts("", F.count_if)
    )
    sums = [F.sum(f"{s}_{n}").alias(f"{s}_{n}") for s in LABEL_SOURCES for n in _LABELS]
    per_word = per_tag.groupBy("period", "word").agg(
        F.min(F.struct((-F.col("_n")).alias("k"), "tag")).alias("_t"), F.sum("_n").alias("n_total"), *sums
    ).withColumn("top_tag", F.col("_t.tag"))
    return _unpivot_sources(per_word, ["period", "word", "top_tag", "n_total"]).select(*STATS_COLUMNS)


def oov_post_stats(oov: DataFrame) -> DataFrame:
    """As :func:`oov_token_stats`, but label counts and total count distinct posts.

    Folding to one row per ``(post, word)`` groups by a key that includes
    ``post_id``, so it reuses the tokens' partitioning without a shuffle.
    """
    per_post = oov.select("period", "word", "post_id", "gold", "pred").distinct()
    per_word = per_post.groupBy("period", "word").agg(
        F.count(F.lit(1)).alias("n_total"), *_label_counts("", F.count_if)
    )
    joined = per_word.join(_top_tags(oov), ["period", "word"])
    return _unpivot_sources(joined, ["period", "word", "top_tag", "n_total"]).select(*STATS_COLUMNS)


def class_totals(scored: DataFrame, final: DataFrame) -> DataFrame:
    """Per period, label source and unit: accepted posts (or their final tokens) in total, positive, negative.

    For the gold label the total counts everything; for the predicted label
    only labels 0 and 4.
    """
    accepted = scored.filter(F.col("reject_reason").isNull()).select("post_id", "period", "gold", "pred")
    tokens = final.select("post_id").join(accepted, "post_id")

    def counts(df, unit):
        agg = df.groupBy("period").agg(
            F.count(F.lit(1)).alias("gold_n_total"),
            F.count_if(F.col("gold") == POSITIVE).alias("gold_n_pos"),
            F.count_if(F.col("gold") == NEGATIVE).alias("gold_n_neg"),
            F.count_if(F.col("pred").isin(POSITIVE, NEGATIVE)).alias("pred_n_total"),
            F.count_if(F.col("pred") == POSITIVE).alias("pred_n_pos"),
            F.count_if(F.col("pred") == NEGATIVE).alias("pred_n_neg"),
        )
        rows = F.array(*[
            F.struct(F.lit(s).alias("label_source"), F.lit(unit).alias("unit"),
                     *[F.col(f"{s}_{n}").alias(n) for n in ("n_total", "n_pos", "n_neg")])
            for s in LABEL_SOURCES
        ])
        return agg.select("period", F.explode(rows).alias("_r")).select("period", "_r.*")

    return counts(accepted, "post").unionByName(counts(tokens, "token"))


def share_lexicon(post_stats: DataFrame, min_each: int = 6) -> DataFrame:
    """Words with ``min_each`` or more posts in both classes: positive and negative shares."""
    support = F.col("n_pos") + F.col("n_neg")
    out = post_stats.filter((F.col("n_pos") >= min_each) & (F.col("n_neg") >= min_each)).select(
        "period", "label_source", "word", "top_tag", "n_pos", "n_neg", support.alias("support"),
        (F.col("n_pos") / support).alias("p_pos"), (F.col("n_neg") / support).alias("p_neg"),
    )
    return out.withColumn("score", F.col("p_pos") - F.col("p_neg"))


def pmi_lexicon(post_stats: DataFrame, totals: DataFrame, min_each: int = 6) -> DataFrame:
    """PMI with the positive class minus PMI with the negative class, scaled to [-1, 1].

    The range runs over each (period, label source) dictionary, a word that
    fails the ``min_each`` gate counting as 0.  The per-dictionary totals and
    ranges are one row per dictionary, so they are broadcast.
    """
    n = totals.filter(F.col("unit") == "post").select(
        "period", "label_source", F.col("n_pos").alias("_tot_pos"), F.col("n_neg").alias("_tot_neg")
    ).filter((F.col("_tot_pos") > 0) & (F.col("_tot_neg") > 0))
    j = post_stats.join(F.broadcast(n), ["period", "label_source"])
    passes = (F.col("n_pos") >= min_each) & (F.col("n_neg") >= min_each)
    raw = F.log2(
        (F.col("n_pos").cast("double") * F.col("_tot_neg")) / (F.col("n_neg").cast("double") * F.col("_tot_pos"))
    )
    j = j.withColumn("raw_pmi", F.when(passes, raw)).withColumn("_pass", passes)
    ranges = j.groupBy("period", "label_source").agg(
        F.min(F.coalesce("raw_pmi", F.lit(0.0))).alias("_lo"), F.max(F.coalesce("raw_pmi", F.lit(0.0))).alias("_hi")
    )
    out = j.filter("_pass").join(F.broadcast(ranges), ["period", "label_source"])
    score = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0)).otherwise(
        F.lit(2.0) * (F.col("raw_pmi") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) - F.lit(1.0)
    )
    return out.select(
        "period", "label_source", "word", "top_tag", "n_pos", "n_neg",
        (F.col("n_pos") + F.col("n_neg")).alias("support"), "raw_pmi", score.alias("score"),
    )


def lexicon_stats(base_lexicon: DataFrame) -> DataFrame:
    """Entries leaning positive or negative, all zero, or balanced (listed); all four categories present."""
    spark = base_lexicon.sparkSession
    cat = (
        F.when(F.col("pos") > F.col("neg"), "positive")
        .when(F.col("neg") > F.col("pos"), "negative")
        .when(F.col("pos") == 0, "zero")
        .otherwise("balanced")
    )
    entry = F.when(cat == "balanced", F.concat_ws("#", "word", "pos_class"))
    agg = base_lexicon.groupBy(cat.alias("category")).agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list(entry)).alias("words")
    )
    categories = spark.createDataFrame([(c,) for c in ("positive", "negative", "zero", "balanced")], "category string")
    return F.broadcast(categories).join(agg, "category", "left").select(
        "category", F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("words", F.array().cast("array<string>")).alias("words"),
    )


def rank_words(post_stats: DataFrame) -> DataFrame:
    """Rank of each word in its (period, label source) dictionary by total, largest first, then word.

    Ranked without a window over the whole dictionary (see
    :func:`lexidrift.operators.ranking.rank_within_groups`).
    """
    base = post_stats.select("period", "label_source", "word", "n_total")
    return rank_within_groups(
        base, ["period", "label_source"], [F.col("n_total").desc(), F.col("word").asc()]
    ).select("period", "label_source", "word", "n_total", "rank")


def top_oov_words(post_stats: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-ranked words of each dictionary with their label counts.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so only ``k`` rows per dictionary and task are exchanged.
    """
    w = Window.partitionBy("period", "label_source").orderBy(F.col("n_total").desc(), F.col("word").asc())
    return post_stats.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "period", "label_source", "word", F.col("rank").cast("int").alias("rank"), "top_tag",
        "n_pos", "n_neg", "n_neutral", "n_none", "n_total",
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Posts per (period, gold, pred); rejected posts count as pred 5."""
    return scored.groupBy("period", "gold", "pred").agg(F.count(F.lit(1)).alias("n"))


def drop_rejected(scored: DataFrame) -> DataFrame:
    """Accepted posts only: ``reject_reason`` alone decides."""
    return scored.filter(F.col("reject_reason").isNull())


def rejection_stats(reasons: DataFrame) -> DataFrame:
    """Posts per (period, reject_reason), accepted posts under a null reason."""
    return reasons.groupBy("period", "reject_reason").agg(F.count(F.lit(1)).alias("n"))


def lexicon_coverage(token_scores: DataFrame, scored: DataFrame) -> DataFrame:
    """Per period: final tokens of accepted posts, lexicon hits, coverage, distinct unknown words, no-hit posts."""
    accepted = scored.filter(F.col("reject_reason").isNull())
    toks = token_scores.join(accepted.select("post_id"), "post_id", "left_semi")
    totals = toks.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_tokens"), F.count("score").alias("n_hits")
    )
    oov = toks.filter(F.col("score").isNull()).select("period", "word").distinct().groupBy("period").agg(
        F.count(F.lit(1)).alias("n_oov_words")
    )
    no_hit = accepted.groupBy("period").agg(F.count_if(F.col("pred") == NO_HIT).alias("n_posts_no_hit"))
    j = totals.join(oov, "period", "left").join(no_hit, "period", "left")
    return j.select(
        "period", "n_tokens", "n_hits", (F.col("n_hits") / F.col("n_tokens")).alias("coverage"),
        F.coalesce("n_oov_words", F.lit(0)).alias("n_oov_words"),
        F.coalesce("n_posts_no_hit", F.lit(0)).alias("n_posts_no_hit"),
    )


def accuracy_by_month(scored: DataFrame) -> DataFrame:
    """Per period and class 0, 2, 4: precision and recall of the lexicon's labels, and overall accuracy."""
    s = scored.filter(F.col("gold").isin(NEGATIVE, NEUTRAL, POSITIVE))
    per_period = s.groupBy("period").agg(
        *[F.count_if(F.col("gold") == v).alias(f"g{v}") for v in (0, 2, 4)],
        *[F.count_if(F.col("pred") == v).alias(f"p{v}") for v in (0, 2, 4)],
        *[F.count_if((F.col("gold") == v) & (F.col("pred") == v)).alias(f"b{v}") for v in (0, 2, 4)],
        (F.count_if(F.col("gold") == F.col("pred")) / F.count(F.lit(1))).alias("accuracy"),
    )
    rows = F.array(*[
        F.struct(F.lit(v).alias("label"), F.col(f"g{v}").alias("n_gold"), F.col(f"p{v}").alias("n_pred"),
                 F.col(f"b{v}").alias("n_both"))
        for v in (0, 2, 4)
    ])
    out = per_period.select("period", "accuracy", F.explode(rows).alias("_r")).select("period", "_r.*", "accuracy")
    return out.select(
        "period", "label", "n_gold", "n_pred", "n_both",
        F.try_divide(F.col("n_both"), F.col("n_pred").cast("double")).alias("precision"),
        F.try_divide(F.col("n_both"), F.col("n_gold").cast("double")).alias("recall"),
        "accuracy",
    )


def polar_word_frequencies(final: DataFrame, scored: DataFrame) -> DataFrame:
    """Final words of accepted posts labelled positive or negative: occurrences in each."""
    polar = scored.filter(F.col("reject_reason").isNull() & F.col("pred").isin(POSITIVE, NEGATIVE)).select(
        "post_id", "pred"
    )
    return final.join(polar, "post_id").groupBy("period", "word").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("pred") == POSITIVE).alias("n_pos"),
        F.count_if(F.col("pred") == NEGATIVE).alias("n_neg"),
    )


def word_drift_report(share: DataFrame, min_abs: float = 0.4) -> DataFrame:
    """Words whose gold-learned score flips clearly between consecutive months."""
    s = share.filter(F.col("label_source") == "gold").select("word", "period", "score", "support")
    a = s.select("word", F.col("period").alias("period_from"), F.col("score").alias("score_from"),
                 F.col("support").alias("support_from"), F.add_months("period", 1).alias("period_to"))
    b = s.select("word", F.col("period").alias("period_to"), F.col("score").alias("score_to"),
                 F.col("support").alias("support_to"))
    j = a.join(b, ["word", "period_to"])
    flip = ((F.col("score_from") >= min_abs) & (F.col("score_to") <= -min_abs)) | (
        (F.col("score_from") <= -min_abs) & (F.col("score_to") >= min_abs)
    )
    return j.filter(flip).select("word", "period_from", "period_to", "score_from", "score_to",
                                 "support_from", "support_to")


def emerging_words(frequencies: DataFrame, min_count: int = 11) -> DataFrame:
    """Words frequent in a month that occur in no earlier month (the earliest month is never emerging)."""
    first = frequencies.groupBy("word").agg(F.min("period").alias("_first"))
    earliest = frequencies.select(F.min("period")).scalar()
    return (
        frequencies.filter(F.col("n") >= min_count)
        .join(first, "word")
        .filter((F.col("period") == F.col("_first")) & (F.col("period") > earliest))
        .select("period", "word", "n")
    )


def compare_labels(base: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per period, posts by (base label, enriched label), with how many agree with gold under each."""
    e = enriched.select("post_id", F.col("pred").alias("pred_enriched"))
    j = base.select("post_id", "period", "gold", F.col("pred").alias("pred_base")).join(e, "post_id")
    return j.groupBy("period", "pred_base", "pred_enriched").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("gold") == F.col("pred_base")).alias("n_gold_agree_base"),
        F.count_if(F.col("gold") == F.col("pred_enriched")).alias("n_gold_agree_enriched"),
    )


def label_agreement(labelled: dict[str, DataFrame]) -> DataFrame:
    """Per period and labelling method, how many posts with a given label get one, and the right one.

    ``labelled`` has the scored posts of each method; posts whose given label is none of the three classes are left out.
    """
    parts = [scored.filter(F.col("gold").isin(0, 2, 4)).select("period", F.lit(method).alias("method"), "gold", "pred")
             for method, scored in labelled.items()]
    rows = reduce(DataFrame.unionByName, parts)
    counts = rows.groupBy("period", "method").agg(
        F.count("*").alias("n_posts"), F.count_if(F.col("pred") != 5).alias("n_labelled"), F.count_if(F.col("pred") == F.col("gold")).alias("n_correct"))
    return counts.withColumn("accuracy", F.col("n_correct") / F.col("n_posts"))


def author_sentiment(scored: DataFrame, posts: DataFrame) -> DataFrame:
    """Posts of each author and period by predicted label; posts without an author are one group."""
    labels = {"n_pos": 4, "n_neg": 0, "n_neutral": 2, "n_none": 5}
    return scored.join(posts.select("post_id", "author"), "post_id").groupBy("period", "author").agg(
        F.count("*").alias("n_posts"), *[F.count_if(F.col("pred") == label).alias(name) for name, label in labels.items()])
