"""Outputs made from scored posts: the long export, labels of feed records, and reports, on hand-worked rows."""

import os
import shutil
from datetime import date

from lexidrift.operators import dictionaries as D
from lexidrift.plans import jobs
from lexidrift.plans.corpus import Corpus
from lexidrift.sources.resources import Resources

JAN, FEB = date(2026, 1, 1), date(2026, 2, 1)
FEED_RESOURCES = ["resource_lines", "senses", "word_index", "irregular_forms", "tagged_corpus", "gazetteer"]


def word_resources(spark):
    """Small made-up language resources."""
    lists = [("dictionary", w) for w in ("good,1", "love,1", "shop,1", "very,1")] + [("slang", "gr8::great"), ("stop_words", "very"), ("opposites", "good::bad")]
    tags = {"good": "JJ", "love": "VB", "not": "RB", "very": "RB", "shop": "NN", "shops": "NNS"}
    return Resources(
        resource_lines=spark.createDataFrame([(k, name, k, line) for k, (name, line) in enumerate(lists)], "entry_id long, list_name string, line_no int, line string"),
        senses=spark.createDataFrame([(1, "a", 0.5, 0.0, "good#1", ""), (2, "v", 0.25, 0.0, "love#1", "")],
                                     "synset_id long, pos_class string, pos double, neg double, terms string, gloss string"),
        word_index=spark.createDataFrame([(1, "shop", "n")], "word_id long, word string, pos_class string"),
        irregular_forms=spark.createDataFrame([], "form_id long, word string, pos_class string, lemma string"),
        tagged_corpus=spark.createDataFrame([(1, k, w, t) for k, (w, t) in enumerate(tags.items())], "sentence_id long, position int, word string, tag string"))


def test_long_rows(spark):
    posts = [(1, 4, "good good shop shop zorb #Fun! gr8"), (2, 0, "not love good shop"), (3, 2, "unknown words"), (4, None, None), (5, 4, "good shop very")] + [
        (10 + k, 2, "good love shop not zorb") for k in range(11)]
    frame = spark.createDataFrame([(i, g, "Wed Jan 14 21:21:34 +0000 2026", "NO_QUERY", "me", t) for i, g, t in posts],
                                  "post_id long, gold int, post_date string, query string, author string, text string")
    got = {r["post_id"]: r.asDict() for r in jobs.long_rows(Corpus(frame, word_resources(spark), deduplicated=True, clean=True)).collect()}
    assert len(got) == len(posts)
    first = got[1]
    assert first["text"] == "good_JJ good_JJ shop_NN shop_NN zorb_NN" and first["oov_words"] == ["shop_NN", "shop_NN", "zorb_NN"]
    assert (first["hashtags"], first["slang1"], first["slang2"], first["rare_words"]) == (["fun!"], ["gr8"], [], ["fun_NN", "great_NN"])
    assert (first["pred"], first["score"], first["reject_reason"]) == (4, 0.5, None)
    assert got[2]["text"] == "not_love_VB good_JJ shop_NN" and got[2]["oov_words"] == ["shop_NN"]
    assert got[3]["reject_reason"] == "not_in_dictionary" and got[3]["text"] == "" and got[3]["rare_words"] == []
    assert got[4]["reject_reason"] == "blank" and got[4]["hashtags"] == []
    # "very" occurs once, so it is rare here and the post is left with two words.
    assert got[5]["reject_reason"] == "too_few_tokens" and (got[5]["text"], got[5]["oov_words"], got[5]["rare_words"]) == ("", [], ["very_RB"])


def test_agreement_and_authors(spark):
    schema = "post_id long, period date, gold int, pred int"
    base = spark.createDataFrame([(1, JAN, 4, 4), (2, JAN, 0, 5), (3, JAN, 1, 4), (4, FEB, 2, 2), (5, FEB, None, 0)], schema)
    other = spark.createDataFrame([(1, JAN, 4, 0), (2, JAN, 0, 0), (3, JAN, 1, 4), (4, FEB, 2, 5), (5, FEB, None, 0)], schema)
    got = sorted(tuple(r) for r in D.label_agreement({"base": base, "avg": other}).collect())
    assert got == [(JAN, "avg", 2, 2, 1, 0.5), (JAN, "base", 2, 1, 1, 0.5), (FEB, "avg", 1, 0, 0, 0.0), (FEB, "base", 1, 1, 1, 1.0)]
    authors = spark.createDataFrame([(1, "a"), (2, "A "), (3, None), (4, ""), (5, None)], "post_id long, author string")
    got = {(r[0], r[1]): tuple(r[2:]) for r in D.author_sentiment(base, authors).collect()}
    assert got == {(JAN, "a"): (1, 1, 0, 0, 0), (JAN, "A "): (1, 0, 0, 0, 1), (JAN, None): (1, 1, 0, 0, 0), (FEB, ""): (1, 0, 0, 1, 0), (FEB, None): (1, 0, 1, 0, 0)}


def test_next_month_is_never_labelled_with_its_own_lexicon(spark, data_root):
    corpus = Corpus.load(spark, os.path.join(data_root, "sf0.001"))
    stored = spark.createDataFrame([(date(2025, 12, 1), m, "old", 0.5) for m in ("avg", "pmi")] + [(JAN, "avg", "stale", 1.0)],
                                   "period date, method string, word string, score double")
    for method, learned in (("avg", corpus.share), ("pmi", corpus.pmi)):
        own = {(r[0], r[1]) for r in learned.filter("label_source = 'gold'").select("period", "word").collect()}
        got = {(r["period"], r["word"]) for r in jobs.prior_month_lexicon(corpus, stored, method).collect()}
        assert (JAN, "old") in got and len(got) > len(stored.head(3)) - 2
        later = {(date(p.year + p.month // 12, p.month % 12 + 1, 1), w) for p, w in own}
        assert got - {(JAN, "old"), (FEB, "stale")} == later and ((FEB, "stale") in got) == (method == "avg" and not any(p == JAN for p, _ in own))
