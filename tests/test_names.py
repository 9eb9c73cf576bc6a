"""Names that the gazetteer lacks: found in held-out sentences, without looking at tags or held-out phrases."""

import os

import pytest
from pyspark.sql import functions as F

from lexidrift.operators import names
from lexidrift.plans import jobs


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_most_unlisted_names_are_found(spark, folder):
    truth = spark.read.parquet(f"{folder}/tagged_sentences.parquet").filter("is_test").select("sentence_id", "position", "tag")
    found = jobs.find_unlisted_names(spark, folder).join(truth, ["sentence_id", "position"])
    assert found.count() == truth.count()
    name, said = F.col("tag") == "NNP", F.col("entity_class") != "O"
    both, names_, verdicts = found.filter("not listed and tag is not null").select(
        F.count_if(name & said), F.count_if(name), F.count_if(said)).first()
    assert names_ and both >= 0.8 * names_ and both >= 0.8 * verdicts


def test_held_out_phrases_are_found(spark, folder):
    rows = {r["entity_class"]: r for r in jobs.unlisted_names_found(spark, folder).collect()}
    assert rows[None]["n_phrases"] == sum(r["n_phrases"] for k, r in rows.items() if k) > 10
    # Names of organisations are often common nouns in these sentences, so they are not expected.
    assert min(rows[c]["share_found"] for c in ("PERSON", "LOCATION")) >= 0.8


def _sentences(spark, texts, first=0):
    return spark.createDataFrame([(first + i, k, w) for i, t in enumerate(texts) for k, w in enumerate(t.split(" "))],
                                 "sentence_id long, position int, word string")


def test_small_case(spark):
    # Made-up sentences and names; Zumford is not listed, but ends like listed places.
    learn = _sentences(spark, ["we went to Alford", "we went to Belford", "we saw Celford today", "the cat saw Anna", "The dog saw the cat"] * 3)
    rows = _sentences(spark, ["The cat went to Zumford", "anna saw the dog"])
    gazetteer = spark.createDataFrame([(1, "Alford", "LOCATION"), (2, " belford ", "LOCATION"), (4, "Celford", "LOCATION"), (5, "Anna", "PERSON")],
                                      "entry_id long, phrase string, entity_class string")
    got = {(r["sentence_id"], r["position"]): (r["listed"], r["entity_class"]) for r in names.find_names(learn, rows, gazetteer, 1).collect()}
    assert got.pop((0, 4)) == (False, "LOCATION")
    assert got.pop((1, 0)) == (True, "PERSON")
    assert len(got) == 7 and set(got.values()) == {(False, "O")}
    # Without a gazetteer there is nothing to learn names from.
    none = names.find_names(learn, rows, gazetteer.limit(0), 1).collect()
    assert len(none) == 9 and not any(r["listed"] or r["entity_class"] != "O" for r in none)


def test_phrases_are_held_out_by_their_first_entry(spark):
    gazetteer = spark.createDataFrame([(3, "Anna", "PERSON"), (4, " anna", "LOCATION"), (5, "Bo  Li", "PERSON"), (6, "bo li", "PERSON")],
                                      "entry_id long, phrase string, entity_class string")
    known, held = names.split_gazetteer(gazetteer)
    assert sorted(r[0] for r in known.collect()) == [5, 6] and sorted(r[0] for r in held.collect()) == [3, 4]
