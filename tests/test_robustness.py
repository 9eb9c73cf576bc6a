"""Cases that once lost rows or put a hot key into one task.  All posts and lines are made up for these tests."""

from pyspark.sql import functions as F

from lexidrift.operators.clean import clean_posts
from lexidrift.operators.ranking import rank_within_groups
from lexidrift.operators.tokens import prune_rare_words
from lexidrift.plans.corpus import Corpus
from lexidrift.session import sized, stored_in_buckets
from lexidrift.sources.resources import Resources


def test_slang_hit_outlives_its_first_word(spark):
    norm = spark.createDataFrame([(1, None, "hi m8 http://a.b/c @you sooooo"), (2, None, "")], "post_id long, period date, clean_text string")
    slang = spark.createDataFrame([("m8", "1 mate")], "word string, replacement string")
    dictionary = spark.createDataFrame([("hi", None)], "word string, replacement string")
    got = {r["post_id"]: r for r in clean_posts(norm, slang, slang.limit(0), dictionary).collect()}
    assert (got[1]["clean_text"], got[1]["slang1"], got[1]["slang2"]) == ("hi mate so", ["m8"], [])
    assert (got[2]["clean_text"], got[2]["slang1"]) == ("", [])


def test_ranks_are_distinct_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(1_200_000).select((F.col("id") % 2).alias("g"), F.xxhash64("id").alias("x"))
        ranked = rank_within_groups(rows, ["g"], [F.col("x")])
        assert [tuple(r) for r in ranked.groupBy("g").agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).orderBy("g").collect()] == [
            (0, 600_000, 1, 600_000), (1, 600_000, 1, 600_000)]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_a_word_with_a_third_of_all_tokens_is_split(spark, tmp_path):
    tokens = spark.range(600_000).select(
        F.lit("2026-01-01").cast("date").alias("period"), F.col("id").alias("post_id"),
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("w"), F.col("id") % 20_000)).alias("word"))
    counts = tokens.groupBy("period", "word").agg(F.count("*").alias("n"))
    counts.write.parquet(f"{tmp_path}/counts")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        pruned = prune_rare_words(tokens, spark.read.parquet(f"{tmp_path}/counts"))
        rows = pruned.collect()
        assert len(rows) == 600_000 and {r["n_period"] for r in rows if r["word"] == "hot"} == {200_000}
        assert "skew=true" in pruned._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_pipeline_tokens_come_from_cleaned_text(spark, data_root):
    source = f"{data_root}/sf0.001"
    text = "see http://noise.example/x @someone &amp; a coooool phone 2026"
    posts = spark.read.parquet(f"{source}/posts.parquet").limit(1).withColumns(
        {"text": F.lit(text), "post_date": F.lit("2026-02-03T10:00:00Z")})
    words = [r["word"] for r in Corpus(posts, Resources.load(spark, source), clean=True).tokens.orderBy("idx").collect()]
    assert "phone" in words and not {"http", "noise", "someone", "amp", "2026", "coooool"} & set(words)


def test_large_resource_tables_are_stored_by_several_tasks(spark):
    stored = sized(spark.range(0, 1000, 1, 4), "numbers")
    assert stored.count() == 1000 and len(stored.inputFiles()) == 4


def test_steps_by_post_read_stored_stages_without_a_shuffle(spark, data_root):
    source = f"{data_root}/sf0.001"
    c = Corpus(spark.read.parquet(f"{source}/posts.parquet").limit(50), Resources.load(spark, source))
    for steps in (c.gate.join(c.tokens, "post_id"), c.negated, c.reasons, c.token_scores.join(c.scored, "post_id")):
        steps.collect()
        assert "Exchange hashpartitioning(post_id" not in steps._jdf.queryExecution().executedPlan().toString()


def test_tables_stored_in_buckets_keep_every_row_and_leave_no_catalog_entry(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "b")], "k int, v string")
    back = stored_in_buckets(rows, "rows", "k")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("lexidrift_")]
