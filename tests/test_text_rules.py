"""Cleaning rules on small made-up posts, including odd ones."""

from pyspark.sql import functions as F

from lexidrift.operators import clean as C


def _norm(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    return C.normalize_text(spark.createDataFrame(rows, "post_id long, text string"))


def _col(df, name="text"):
    return [r[name] for r in df.orderBy("post_id").collect()]


def _list(spark, rows):
    return spark.createDataFrame(rows, "word string, replacement string")


def test_normalize_collapses_every_white_space_and_is_idempotent(spark):
    n = _norm(spark, ["  Hello\tWORLD  x\n", None, " \t ", "Ünïcode"])
    assert _col(n, "clean_text") == ["hello world x", "", "", "ünïcode"]
    assert _col(n, "is_blank") == [False, True, True, False]
    again = C.normalize_text(n.select("post_id", F.col("clean_text").alias("text")))
    assert _col(again, "clean_text") == _col(n, "clean_text")


def test_social_markup_keeps_hashtag_word_and_email(spark):
    out = C.strip_social_markup(_norm(spark, ["@pat #rain! a@b.com", "@only"]))
    assert _col(out) == ["rain! a@b.com", ""]
    assert _col(out, "is_blank") == [False, True]


def test_social_tokens_drop_whole_tokens(spark):
    out = C.strip_social_tokens(_norm(spark, ["@pat #rain! a@b.com see", "#x"]))
    assert _col(out) == ["see", ""]


def test_web_noise(spark):
    out = C.strip_web_noise(_norm(spark, ["see http://example.com/a1 &amp; 42 ipad2", "x &#39; www.a.co/zz y"]))
    assert _col(out) == ["see 42 ipad2", "x &#39; y"]


def test_numbers_keep_mixed_words(spark):
    out = C.strip_numbers(_norm(spark, ["ipad2 2nd 10am 42 $20 50% a_1"]))
    assert _col(out) == ["ipad2 2nd 10am $ % a_1"]


def test_symbols(spark):
    out = C.strip_symbols(_norm(spark, ["café!! don't", "!!!"]))
    assert _col(out) == ["caf don t", ""]
    assert _col(out, "is_blank") == [False, True]


def test_hashtags_keep_repeats_and_punctuation(spark):
    n = _norm(spark, ["#rain! x #rain # #Sun"]).withColumn("period", F.lit(None).cast("date"))
    out = C.extract_hashtags(n).orderBy("pos").collect()
    assert [(r.pos, r.hashtag) for r in out] == [(0, "rain!"), (2, "rain"), (4, "sun")]


def test_slang_is_not_rescanned_and_hits_are_listed(spark):
    slang = _list(spark, [("thx", "thanks"), ("pls", "plz"), ("plz", "please")])
    out = C.expand_slang(_norm(spark, ["thx pls!", "pls thx pls"]), slang).orderBy("post_id").collect()
    assert (out[0].text, list(out[0].hits)) == ("thanks pls!", ["thx"])
    assert (out[1].text, list(out[1].hits)) == ("plz thanks plz", ["pls", "thx", "pls"])


def test_contractions_match_whole_tokens_only(spark):
    c = _list(spark, [("don't", "do not")])
    assert _col(C.expand_contractions(_norm(spark, ["don't go", "don't!"]), c)) == ["do not go", "don't!"]


def test_prefixes(spark):
    d = _list(spark, [("replay", None)])
    out = C.resolve_prefixes(_norm(spark, ["re-play pre-zorb", "re-pre-x ok"]), d)
    assert _col(out) == ["replay zorb", "x ok"]


def test_elongation(spark):
    d = _list(spark, [("cool", None)])
    assert _col(C.collapse_elongation(_norm(spark, ["cooool waitttt"]), d)) == ["cool wait"]


def test_slang_stats_counts_second_pass(spark):
    slang = _list(spark, [("pls", "plz"), ("plz", "please")])
    n = _norm(spark, ["pls x", "nothing"]).withColumn("period", F.to_date(F.lit("2026-01-01")))
    r = C.slang_stats(n, slang).collect()[0]
    assert (r.n_posts, r.pass1_hits, r.pass2_hits, r.posts_with_hits) == (2, 1, 1, 1)


def test_two_pass_cleaning(spark):
    slang = _list(spark, [("thx", "thanks")])
    contr = _list(spark, [("don't", "do not")])
    dic = _list(spark, [("cool", None), ("replay", None)])
    n = _norm(spark, ["@sam THX cooool #Launch, don't re-play 42 http://a.com/x"]).withColumn(
        "period", F.lit(None).cast("date"))
    r = C.clean_posts(n, slang, contr, dic).collect()[0]
    assert r.clean_text == "thanks cool launch do not replay"
    assert list(r.hashtags) == ["launch,"]
    assert list(r.slang1) == ["thx"]
