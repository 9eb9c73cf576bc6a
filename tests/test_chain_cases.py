"""Hand-worked cases of the token chain, the learned lexicons and the rankings (made-up rows)."""

import math

from pyspark.sql import functions as F

from lexidrift.operators import dictionaries as D
from lexidrift.operators import entities as E
from lexidrift.operators import scoring as S
from lexidrift.operators import tokens as T
from lexidrift.sources import resources as R

TOK = "post_id long, idx int, period date, gold int, word string, tag string, pos_class string"


def _tokens(spark, words, post_id=1):
    cls = {"RB": "r", "VB": "v", "JJ": "a", "NN": "n", "DT": "other"}
    rows = [(post_id, i, None, 4, w, t, cls[t]) for i, (w, t) in enumerate(words)]
    return spark.createDataFrame(rows, TOK)


def _negate(spark, words, opposites=(("good", "bad"),)):
    opp = spark.createDataFrame(list(opposites), "word string, replacement string")
    out = T.apply_negation(_tokens(spark, words), opp).orderBy("idx").collect()
    return [(r.word, r.negated) for r in out]


def test_negation_examples(spark):
    assert _negate(spark, [("not", "RB"), ("really", "RB"), ("love", "VB"), ("golf", "NN")]) == [
        ("love", True), ("golf", False)]
    assert _negate(spark, [("not", "RB"), ("very", "RB"), ("good", "JJ"), ("mood", "NN")]) == [
        ("bad", False), ("mood", False)]
    four_nouns = [("not", "RB")] + [(f"n{i}", "NN") for i in range(4)] + [("love", "VB")]
    assert _negate(spark, four_nouns) == [("not", False)] + [(f"n{i}", False) for i in range(4)] + [("love", False)]
    assert _negate(spark, [("not", "RB"), ("not", "RB"), ("love", "VB")]) == [("love", True)]


def test_bare_negators_are_dropped(spark):
    four_nouns = [("not", "RB")] + [(f"n{i}", "NN") for i in range(4)] + [("love", "VB")]
    opp = spark.createDataFrame([("good", "bad")], "word string, replacement string")
    out = T.drop_bare_negators(T.apply_negation(_tokens(spark, four_nouns), opp))
    assert [r.word for r in out.orderBy("idx").collect()] == ["n0", "n1", "n2", "n3", "love"]


def test_normalize_negators(spark):
    toks = _tokens(spark, [("none", "NN"), ("of", "NN"), ("piano", "NN"), ("no", "DT"), ("of", "NN"),
                           ("nobody", "NN")])
    out = T.normalize_negators(toks).orderBy("idx").collect()
    assert [(r.idx, r.word, r.tag) for r in out] == [
        (0, "not", "RB"), (1, "any", "DT"), (2, "piano", "NN"), (3, "not", "RB"), (4, "any", "DT"),
        (5, "of", "NN"), (6, "nobody", "NN")]
    assert [r.pos_class for r in out][:2] == ["r", "other"]


def test_base_lexicon_weights_senses_by_rank(spark):
    senses = spark.createDataFrame(
        [(1, "a", 0.75, 0.0, "good#1 Good#1"), (2, "a", 0.0, 0.375, " good#2 "), (3, "a", None, 0.1, "x#1"),
         (4, "q", 0.1, 0.1, "y#1"), (5, "n", 0.5, 0.6, "z#1"), (6, "n", 0.1, 0.1, "w#0 v#x")],
        "synset_id long, pos_class string, pos double, neg double, terms string")
    rows = R.read_senses(senses)
    assert rows.filter("valid").count() == 3
    lex = {(r.word, r.pos_class): r for r in R.build_base_lexicon(rows).collect()}
    g = lex[("good", "a")]
    assert (round(g.pos, 9), round(g.neg, 9), round(g.objectivity, 9), round(g.score, 9)) == (0.5, 0.125, 0.375, 0.375)
    assert len(lex) == 1


def test_lemma_table_priorities(spark):
    index = spark.createDataFrame([("play", "v"), ("plays", "v"), ("box", "n"), ("sad", "a")],
                                  "word string, pos_class string")
    irregular = spark.createDataFrame([("sadder", "a", "sad"), ("went", "v", "go"), ("went", "v", "fo")],
                                      "word string, pos_class string, lemma string")
    vocab = spark.createDataFrame([("played", "v"), ("plays", "v"), ("boxes", "n"), ("sadder", "a"), ("went", "v"),
                                   ("play", "v"), ("zzz", "n"), ("quickly", "r")], "word string, pos_class string")
    lookup = R.lemma_lookup(index, irregular)
    out = {(r.word, r.pos_class): (r.lemma, r.source) for r in T.build_lemma_table(vocab, lookup, index).collect()}
    assert out[("played", "v")] == ("play", "rule")
    assert out[("plays", "v")] == ("play", "rule")
    assert out[("boxes", "n")] == ("box", "rule")
    assert out[("sadder", "a")] == ("sad", "irregular")
    assert out[("went", "v")] == ("fo", "irregular")
    assert out[("play", "v")] == ("play", "index")
    assert out[("zzz", "n")] == ("zzz", "none")
    assert out[("quickly", "r")] == ("quickly", "none")


def test_token_scores_boost_and_flip(spark):
    base = spark.createDataFrame([("nice", "a", 0.625), ("sad", "a", -0.5), ("love", "v", 0.5), ("good", "a", 0.375)],
                                 "word string, pos_class string, score double")
    lemmas = spark.createDataFrame([("nicest", "a", "nice"), ("sadder", "a", "sad")],
                                   "word string, pos_class string, lemma string")
    final = spark.createDataFrame(
        [(1, 0, None, 4, "nicest", "JJS", "a", False), (1, 1, None, 4, "sadder", "JJR", "a", True),
         (1, 2, None, 4, "love", "VB", "v", True), (1, 3, None, 4, "good", "JJ", "a", True),
         (1, 4, None, 4, "zorbex", "NN", "n", False), (1, 5, None, 4, "the", "DT", "other", False)],
        TOK + ", negated boolean")
    out = {r.word: r.score for r in S.score_tokens(final, base, lemmas).collect()}
    assert round(out["nicest"], 9) == 0.75 and round(out["sadder"], 9) == -0.55
    assert out["love"] == -0.5 and out["good"] == 0.375
    assert out["zorbex"] is None and out["the"] is None


def test_post_label_rounds_before_sign(spark):
    reasons = spark.createDataFrame([(1, None, 4, None), (2, None, 0, None), (3, None, 2, "blank"), (4, None, 2, None)],
                                    "post_id long, period date, gold int, reject_reason string")
    scores = spark.createDataFrame([(1, 0.375), (1, 0.0), (1, None), (2, 0.1), (2, 0.2), (2, -0.3), (3, 1.0), (4, None)],
                                   "post_id long, score double")
    out = {r.post_id: (r.n_hits, r.pred) for r in S.score_posts(reasons, scores).collect()}
    assert out == {1: (2, 4), 2: (3, 2), 3: (0, 5), 4: (0, 5)}


def _post_stats(spark, rows):
    return spark.createDataFrame(rows, "period date, label_source string, word string, top_tag string, "
                                       "n_pos long, n_neg long, n_neutral long, n_none long, n_total long")


def test_share_and_pmi_examples(spark):
    p = "2026-01-01"
    stats = _post_stats(spark, [(None, "gold", w, "NN", a, b, 0, 0, a + b)
                                for w, a, b in [("w1", 24, 6), ("w2", 12, 12), ("w3", 6, 24), ("w4", 5, 50)]])
    stats = stats.withColumn("period", F.to_date(F.lit(p)))
    share = {r.word: r for r in D.share_lexicon(stats).collect()}
    assert set(share) == {"w1", "w2", "w3"}
    assert (round(share["w1"].p_pos, 9), round(share["w1"].score, 9)) == (0.8, 0.6)
    totals = spark.createDataFrame([(p, "gold", "post", 300, 100, 200)],
                                   "period string, label_source string, unit string, n_total long, n_pos long, n_neg long"
                                   ).withColumn("period", F.to_date("period"))
    pmi = {r.word: r for r in D.pmi_lexicon(stats, totals).collect()}
    assert [round(pmi[w].raw_pmi, 9) for w in ("w1", "w2", "w3")] == [3.0, 1.0, -1.0]
    assert [round(pmi[w].score, 9) for w in ("w1", "w2", "w3")] == [1.0, 0.0, -1.0]


def test_oov_stats_example(spark):
    rows = [(1, i, None, "zorbex", "NN", 4, 4) for i in range(3)] + [(2, 0, None, "zorbex", "VB", 0, 0),
                                                                     (3, 0, None, "zorbex", "VB", 0, 0)]
    oov = spark.createDataFrame(rows, "post_id long, idx int, period date, word string, tag string, gold int, pred int")
    oov = oov.withColumn("period", F.to_date(F.lit("2026-01-01")))
    tok = D.oov_token_stats(oov).filter("label_source = 'gold'").collect()[0]
    post = D.oov_post_stats(oov).filter("label_source = 'gold'").collect()[0]
    assert (tok.top_tag, tok.n_pos, tok.n_neg, tok.n_total) == ("NN", 3, 2, 5)
    assert (post.top_tag, post.n_pos, post.n_neg, post.n_total) == ("NN", 1, 2, 3)


def test_rank_and_top_k_match_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = [(None, src, f"w{i:04d}", "NN", 0, 0, 0, 0, rnd.randint(1, 30)) for src in ("gold", "pred")
            for i in range(700)]
    stats = _post_stats(spark, rows).withColumn("period", F.to_date(F.lit("2026-02-01")))
    ranked = {(r.label_source, r.word): r.rank for r in D.rank_words(stats).collect()}
    for src in ("gold", "pred"):
        expect = sorted([r for r in rows if r[1] == src], key=lambda r: (-r[8], r[2]))
        assert [ranked[(src, r[2])] for r in expect] == list(range(1, 701))
    top = D.top_oov_words(stats, 20).collect()
    assert len(top) == 40 and all(ranked[(r.label_source, r.word)] == r.rank for r in top)


def test_entities_take_longest_phrase(spark):
    g = spark.createDataFrame([(1, " Pre  Zorb ", "PERSON"), (2, "zorb", "LOCATION"), (3, "zorb", "DATE"),
                               (4, "a b c", "MONEY")], "entry_id long, phrase string, entity_class string")
    toks = spark.createDataFrame([(1, i, w) for i, w in enumerate(["pre", "zorb", "zorb", "x", "a", "b", "c"])],
                                 "post_id long, idx int, word string")
    out = E.tag_entities(toks, g, 3).orderBy("idx").collect()
    assert [(r.entity_class, r.start) for r in out] == [
        ("PERSON", 0), ("PERSON", 0), ("DATE", 2), ("O", 3), ("MONEY", 4), ("MONEY", 4), ("MONEY", 4)]


def test_pmi_scores_stay_in_range(spark, data_root):
    from lexidrift.plans import jobs
    pmi = jobs.pmi_lexicon(spark, f"{data_root}/sf0.001").collect()
    assert all(-1 - 1e-9 <= r.score <= 1 + 1e-9 and not math.isnan(r.score) for r in pmi)
