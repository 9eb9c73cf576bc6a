"""The tagger that reads whole sentences, against brute force and on held-out sentences."""

import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexidrift.operators import tagging
from lexidrift.plans import jobs


def test_best_tags_match_the_best_of_all_sequences():
    rng = random.Random(4)
    tags = ["DT", "NN", "VB"]
    for _ in range(40):
        counts = {t: rng.randrange(1, 9) for n in (1, 2, 3) for t in itertools.product([*tags, tagging.START], repeat=n) if t[-1] != tagging.START}
        chance = tagging.tag_chances(counts)
        words = [[(t, rng.uniform(-3, 3)) for t in rng.sample(tags, rng.randrange(1, 4))] for _ in range(5)]

        def value(path):
            before = [tagging.START, tagging.START, *[t for t, _ in path]]
            return sum(w + chance(*before[k:k + 3]) for k, (_, w) in enumerate(path))

        best = max(itertools.product(*words), key=value)
        assert tagging.best_tags(words, chance) == [t for t, _ in best]


def test_sentences_tagged_together_get_the_tags_they_get_alone():
    rng = random.Random(5)
    names = [tagging.START, "DT", "NN", "VB"]
    chance = tagging.tag_chances({t: rng.randrange(1, 9) for n in (1, 2, 3) for t in itertools.product(names, repeat=n) if t[-1] != tagging.START})
    # Whole weights make many sequences equally good.
    texts = [[[(t, float(rng.randrange(2))) for t in sorted(rng.sample(names[1:], rng.randrange(1, 4)))] for _ in range(rng.randrange(1, 9))] for _ in range(60)]
    words = [word for text in texts for word in text]
    together = tagging.best_sequences(
        np.array([len(text) for text in texts]), np.array([len(word) for word in words]), np.array([names.index(t) for word in words for t, _ in word]),
        np.array([weight for word in words for _, weight in word]), tagging._chances_by_number(names, chance))
    assert [names[k] for k in together] == [tag for text in texts for tag in tagging.best_tags(text, chance)]


def test_chances_blend_long_and_short_contexts():
    chance = tagging.tag_chances({("NN",): 3, ("VB",): 1, ("DT", "NN"): 2, ("^", "DT", "NN"): 1})
    assert chance("^", "DT", "NN") == pytest.approx(math.log(0.6 + 0.35 + 0.05 * 3 / 4))
    assert chance("^", "NN", "VB") == pytest.approx(math.log(0.05 / 4))


def test_context_and_endings(spark):
    # Made-up sentences: "run" is a noun after "the" and a verb after "to"; words in -ly are adverbs.
    known = [("the run ended", "DT NN VBD"), ("to run slowly", "TO VB RB"), ("the walk ended", "DT NN VBD"), ("to walk gladly", "TO VB RB")] * 5
    known += [(f"to go {w}ly", "TO VB RB") for w in ("sad", "mad", "bad", "odd", "dim", "wry")]
    rows = [(s, p, w, t) for s, (words, tags) in enumerate(known) for p, (w, t) in enumerate(zip(words.split(), tags.split(), strict=True))]
    rows.append((999, 0, "untagged", None))
    schema = "sentence_id long, position int, word string, tag string"
    tagger = tagging.fit_tagger(spark.createDataFrame(rows, schema))
    fresh = ["The  run", "to run", "to walk unseenly", "the"]
    tokens = spark.createDataFrame([(s, p, w) for s, text in enumerate(fresh) for p, w in enumerate(text.split())], "sentence_id long, position int, word string")
    got = {(r[0], r[1]): r[2] for r in tagging.tag_sentences(tokens, tagger).collect()}
    assert [got[0, 1], got[1, 1], got[2, 1], got[2, 2], got[3, 0]] == ["NN", "VB", "VB", "RB", "DT"] and len(got) == 8

    untaught = tagging.fit_tagger(spark.createDataFrame([], schema))
    assert {r["tag"] for r in tagging.tag_sentences(tokens, untaught).collect()} == {"NN"}


def test_held_out_sentences(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = jobs.compare_taggers(spark, folder).cache()
    truth = spark.read.parquet(f"{folder}/tagged_sentences.parquet").filter("is_test")
    assert rows.count() == truth.count() and rows.filter("tag_context is null or tag_plain is null").count() == 0
    overall = jobs.tagger_accuracy(spark, folder).filter("tag is null").first()
    assert overall["context"] >= 0.95 and 1 - overall["context"] <= (1 - overall["plain"]) / 2
    n_right = rows.join(truth.select("sentence_id", "position", "tag"), ["sentence_id", "position"]).filter(F.col("tag_context") == F.col("tag")).count()
    assert overall["context"] == pytest.approx(n_right / truth.filter("tag is not null").count())
