"""Cleaning of post text: normalisation, markup, web noise, numbers, symbols and word lists.

Text rules are Java regular expressions applied by Spark.  Word-list rules
(slang, contractions, prefixes, elongations) work on single tokens: the text
is exploded into ``(post_id, pos, token)`` rows, joined against the list, and
folded back into text per post.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexidrift.functions import text as X
from lexidrift.session import sized


def normalized_columns() -> dict[str, Column]:
    """``clean_text`` (lower-cased, white space collapsed and trimmed) and ``is_blank`` of ``text``."""
    clean = X.normalize(F.col("text"))
    return {"clean_text": clean, "is_blank": clean == ""}


def normalize_text(current: DataFrame) -> DataFrame:
    """``post_id, clean_text, is_blank`` of each post."""
    return current.select("post_id", *[e.alias(n) for n, e in normalized_columns().items()])


def strip_social_markup(norm: DataFrame) -> DataFrame:
    """Remove @mentions and the hash sign of hashtags, keeping the hashtag's word."""
    t = X.strip_mentions_and_hash(F.col("clean_text"))
    return norm.select("post_id", t.alias("text"), (t == "").alias("is_blank"))


def strip_social_tokens(norm: DataFrame) -> DataFrame:
    """Drop every whole token holding '@' or '#', e-mail addresses included."""
    kept = F.filter(X.split_words(F.col("clean_text")), lambda w: ~(w.contains("@") | w.contains("#")))
    t = X.join_words(kept)
    return norm.select("post_id", t.alias("text"), (t == "").alias("is_blank"))


def strip_web_noise(norm: DataFrame) -> DataFrame:
    """Replace named HTML entities, then URLs, with spaces; nothing is decoded."""
    return norm.select("post_id", X.strip_web_noise(F.col("clean_text")).alias("text"))


def strip_numbers(norm: DataFrame) -> DataFrame:
    """Delete free-standing digit runs; 'ipad2', '2nd' and '10am' stay."""
    return norm.select("post_id", X.strip_numbers(F.col("clean_text")).alias("text"))


def strip_symbols(norm: DataFrame) -> DataFrame:
    """Turn every run of characters other than ASCII letters, digits and white space into a space."""
    t = X.strip_symbols(F.col("clean_text"))
    return norm.select("post_id", t.alias("text"), (t == "").alias("is_blank"))


def extract_hashtags(norm: DataFrame) -> DataFrame:
    """One row per '#'-token of the normalised text: ``post_id, period, pos, hashtag``."""
    toks = norm.select("post_id", "period", F.posexplode(X.split_words(F.col("clean_text"))).alias("pos", "tok"))
    return toks.filter(F.col("tok").startswith("#") & (F.length("tok") > 1)).select(
        "post_id", "period", F.col("pos").cast("int").alias("pos"), F.expr("substring(tok, 2)").alias("hashtag")
    )


def hashtag_monthly_counts(hashtags: DataFrame) -> DataFrame:
    """Occurrences and distinct posts of each hashtag per period."""
    h = hashtags.filter(F.col("period").isNotNull())
    per_post = h.groupBy("period", "hashtag", "post_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_post.groupBy("period", "hashtag").agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("n_posts"))


# Token-level rewriting -----------------------------------------------------

def explode_tokens(df: DataFrame, text: str = "clean_text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``post_id, *keep, pos, tok``: the text split on single spaces."""
    return df.select("post_id", *keep, F.posexplode(X.split_words(F.col(text))).alias("pos", "tok"))


def fold_tokens(tokens: DataFrame, keep: tuple[str, ...] = (), hits: bool = False) -> DataFrame:
    """Join the tokens of each post back into ``text`` in ``pos`` order (and its ``hits``)."""
    parts = [F.col("pos"), F.col("tok")] + ([F.col("hit")] if hits else [])
    agg = tokens.groupBy("post_id", *keep).agg(F.array_sort(F.collect_list(F.struct(*parts))).alias("_t"))
    out = [X.join_words(F.transform("_t", lambda x: x["tok"])).alias("text")]
    if hits:
        out.append(F.filter(F.transform("_t", lambda x: x["hit"]), lambda h: h.isNotNull()).alias("hits"))
    return agg.select("post_id", *keep, *out)


def lookup_replace(tokens: DataFrame, word_list: DataFrame, key: Column | None = None) -> DataFrame:
    """Replace each token equal to a list word by its replacement; ``hit`` is the replaced token."""
    lst = word_list.select(F.col("word").alias("_w"), F.col("replacement").alias("_r"))
    k = key if key is not None else F.col("tok")
    j = tokens.join(lst, k == F.col("_w"), "left")
    return j.withColumn("hit", F.when(F.col("_r").isNotNull(), F.col("tok"))).withColumn(
        "tok", F.coalesce(F.col("_r"), F.col("tok"))
    ).drop("_w", "_r")


def resolve_prefix_tokens(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """re-/pre- tokens: drop the first hyphen when that makes a dictionary word, else strip the prefixes."""
    prefixed = F.col("tok").rlike(X.PREFIXED_TOKEN)
    joined_form = F.concat(F.substring_index(F.col("tok"), "-", 1), F.expr("substring(tok, instr(tok, '-') + 1)"))
    d = dictionary.select(F.col("word").alias("_dw"), F.lit(True).alias("_in"))
    j = tokens.withColumn("_cand", F.when(prefixed, joined_form)).join(d, F.col("_cand") == F.col("_dw"), "left")
    new = F.when(~prefixed, F.col("tok")).when(F.col("_in"), F.col("_cand")).otherwise(
        X.squeeze(F.regexp_replace(F.col("tok"), X.PREFIX_RUN, ""))
    )
    return j.withColumn("tok", new).drop("_cand", "_dw", "_in")


def collapse_elongation_tokens(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Runs of 3+ equal letters cut to two if that makes a dictionary word, else to one."""
    two, one = X.elongation_candidates(F.col("tok"))
    d = dictionary.select(F.col("word").alias("_dw"), F.lit(True).alias("_in"))
    j = tokens.withColumn("_two", F.when(F.col("tok").rlike(X.ELONGATION), two)).join(
        d, F.col("_two") == F.col("_dw"), "left"
    )
    new = F.when(F.col("_two").isNull(), F.col("tok")).when(F.col("_in"), F.col("_two")).otherwise(one)
    return j.withColumn("tok", new).drop("_two", "_dw", "_in")


def _per_token(norm: DataFrame, step, hits: bool = False) -> DataFrame:
    return fold_tokens(step(explode_tokens(norm)), hits=hits)


def expand_slang(norm: DataFrame, slang: DataFrame) -> DataFrame:
    """``post_id, text, hits``: slang tokens replaced once (no rescan), hits in order."""
    return _per_token(norm, lambda t: lookup_replace(t, slang), hits=True)


def expand_contractions(norm: DataFrame, contractions: DataFrame) -> DataFrame:
    """``post_id, text``: contraction tokens (punctuation included) replaced by their full form."""
    return _per_token(norm, lambda t: lookup_replace(t, contractions).drop("hit"))


def resolve_prefixes(norm: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``post_id, text`` with re-/pre- tokens resolved against the dictionary."""
    return _per_token(norm, lambda t: resolve_prefix_tokens(t, dictionary))


def collapse_elongation(norm: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``post_id, text`` with elongated letters shortened."""
    return _per_token(norm, lambda t: collapse_elongation_tokens(t, dictionary))


def slang_stats(norm: DataFrame, slang: DataFrame) -> DataFrame:
    """Per period: posts, slang hits in each of two passes, and posts with any hit.

    Pass 2 runs the same replacement over pass 1's text, catching
    expansions that are slang again.  Both passes are token-level joins on
    one exploded table, folded once per post.
    """
    t = explode_tokens(norm.filter(F.col("period").isNotNull()), keep=("period",))
    p1 = lookup_replace(t, slang).withColumnRenamed("hit", "hit1")
    # Replacements may hold several words; pass 2 sees them one by one.
    p1 = p1.select("post_id", "period", "pos", "hit1", F.posexplode(X.split_words(F.col("tok"))).alias("sub", "tok"))
    p1 = p1.withColumn("hit1", F.when(F.col("sub") == 0, F.col("hit1")))
    p2 = lookup_replace(p1, slang).withColumnRenamed("hit", "hit2")
    per_post = p2.groupBy("post_id", "period").agg(
        F.count("hit1").alias("_h1"), F.count("hit2").alias("_h2")
    )
    return per_post.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum("_h1").alias("pass1_hits"), F.sum("_h2").alias("pass2_hits"),
        F.count_if((F.col("_h1") + F.col("_h2")) > 0).alias("posts_with_hits"),
    )


# Two-pass cleaning ---------------------------------------------------------

def _resplit(t: DataFrame) -> DataFrame:
    """Split tokens that a rule turned into several words, extending their position path.

    A token that a rule emptied stays if it carries a slang hit.
    """
    cols = [c for c in t.columns if c not in ("tok", "path", "hit1", "hit2")]
    out = t.select(*cols, "path", "hit1", "hit2",
                   F.posexplode(F.split(X.squeeze(F.col("tok")), " ")).alias("_sub", "tok"))
    out = out.filter((F.col("tok") != "") | ((F.col("_sub") == 0) & F.coalesce("hit1", "hit2").isNotNull()))
    return out.select(
        *cols, F.concat("path", F.array("_sub")).alias("path"),
        F.when(F.col("_sub") == 0, F.col("hit1")).alias("hit1"),
        F.when(F.col("_sub") == 0, F.col("hit2")).alias("hit2"), "tok",
    )


def _regex_step(t: DataFrame, fn) -> DataFrame:
    return _resplit(t.withColumn("tok", fn(F.col("tok"))))


def clean_tokens(tokens: DataFrame, slang: DataFrame, contractions: DataFrame, dictionary: DataFrame) -> DataFrame:
    """What the two cleaning passes make of each distinct ``tok``: ``token, text, slang1, slang2``.

    Pass 1 expands slang, lower-cases, removes entities and URLs, resolves
    prefixes, removes numbers, collapses elongations, expands contractions,
    lower-cases and replaces symbols; pass 2 expands slang, lower-cases,
    expands contractions, resolves prefixes, removes numbers, collapses
    elongations and replaces symbols.
    """
    t = tokens.select("tok").distinct().select(
        F.col("tok").alias("token"), F.array(F.lit(0)).alias("path"),
        F.lit(None).cast("string").alias("hit1"), F.lit(None).cast("string").alias("hit2"), "tok",
    )

    def slang_step(t, hit_col):
        r = lookup_replace(t, slang)
        return _resplit(r.withColumn(hit_col, F.coalesce(F.col(hit_col), F.col("hit"))).drop("hit"))

    def contraction_step(t):
        return _resplit(lookup_replace(t, contractions).drop("hit"))

    # Pass 1
    t = slang_step(t, "hit1")
    t = t.withColumn("tok", F.lower("tok"))
    t = _regex_step(t, lambda c: F.regexp_replace(F.regexp_replace(c, X.HTML_ENTITY, " "), X.URL, " "))
    t = resolve_prefix_tokens(t, dictionary)
    t = t.withColumn("tok", F.regexp_replace("tok", X.NUMBER, ""))
    t = collapse_elongation_tokens(t, dictionary)
    t = contraction_step(t)
    t = t.withColumn("tok", F.lower("tok"))
    t = _regex_step(t, lambda c: F.regexp_replace(c, X.SYMBOLS, " "))
    # Pass 2
    t = slang_step(t, "hit2")
    t = t.withColumn("tok", F.lower("tok"))
    t = contraction_step(t)
    t = resolve_prefix_tokens(t, dictionary)
    t = t.withColumn("tok", F.regexp_replace("tok", X.NUMBER, ""))
    t = collapse_elongation_tokens(t, dictionary)
    t = _regex_step(t, lambda c: F.regexp_replace(c, X.SYMBOLS, " "))

    folded = t.groupBy("token").agg(F.array_sort(F.collect_list(F.struct("path", "tok", "hit1", "hit2"))).alias("_t"))
    return folded.select(
        "token", X.join_words(F.col("_t.tok")).alias("text"),
        F.filter("_t.hit1", lambda h: h.isNotNull()).alias("slang1"), F.filter("_t.hit2", lambda h: h.isNotNull()).alias("slang2"),
    )


def clean_posts(norm: DataFrame, slang: DataFrame, contractions: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The two-pass cleaning of normalised posts into clean text, hashtags and slang hits.

    Hashtags are listed and markup is removed; the two passes of :func:`clean_tokens`
    follow.  No rule crosses a space, so each distinct token is cleaned once
    and posts look their tokens up.
    """
    hashtags = extract_hashtags(norm).groupBy("post_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "hashtag"))).alias("_h")
    ).select("post_id", F.transform("_h", lambda x: x["hashtag"]).alias("hashtags"))
    marked = norm.withColumn("clean_text", X.strip_mentions_and_hash(F.col("clean_text")))
    tokens = explode_tokens(marked).filter(F.col("tok") != "")
    cleaned = sized(clean_tokens(tokens, slang, contractions, dictionary), "clean_tokens")
    joined = tokens.join(cleaned, F.col("tok") == F.col("token"))
    folded = joined.groupBy("post_id").agg(F.array_sort(F.collect_list(F.struct("pos", "text", "slang1", "slang2"))).alias("_t"))
    folded = folded.select(
        "post_id",
        X.join_words(F.col("_t.text")).alias("clean_text"), F.flatten("_t.slang1").alias("slang1"), F.flatten("_t.slang2").alias("slang2"),
    )
    empty = F.array().cast("array<string>")
    return (
        norm.select("post_id", "period")
        .join(folded, "post_id", "left")
        .join(hashtags, "post_id", "left")
        .select(
            "post_id", "period", F.coalesce("clean_text", F.lit("")).alias("clean_text"),
            F.coalesce("hashtags", empty).alias("hashtags"), F.coalesce("slang1", empty).alias("slang1"),
            F.coalesce("slang2", empty).alias("slang2"),
            (F.coalesce("clean_text", F.lit("")) == "").alias("is_blank"),
        )
    )
