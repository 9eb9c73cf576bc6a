"""Named entities by gazetteer lookup: joins against the phrases, then the longest match of each place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexidrift.functions.text import trim_white_space
from lexidrift.session import sized


def normal_phrase(phrase: Column) -> Column:
    """A phrase as it is matched: trimmed, lower-cased, with single spaces."""
    return F.array_join(F.split(F.lower(trim_white_space(phrase)), r"\s+"), " ")


def normalize_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """``phrase, n_words, entity_class``: phrases trimmed, lower-cased, single-spaced; lowest class wins."""
    g = gazetteer.select(normal_phrase(F.col("phrase")).alias("phrase"), "entity_class").filter(F.col("phrase") != "")
    g = g.withColumn("n_words", F.size(F.split("phrase", " ")))
    return g.groupBy("phrase", "n_words").agg(F.min("entity_class").alias("entity_class"))


def tag_entities(tokens: DataFrame, gazetteer: DataFrame, max_words: int) -> DataFrame:
    """Label each token with the class of the longest gazetteer phrase matched by a left-to-right scan.

    For every token the phrases of 1..``max_words`` words starting there are
    looked up (broadcast join); the scan itself is a fold over each post's
    token array, so it runs inside the JVM and never leaves the post's task.
    ``idx`` must be contiguous from 0 within a post.
    """
    g = normalize_gazetteer(gazetteer)
    w = Window.partitionBy("post_id").orderBy("idx")
    # The phrase of k words starting at each token (null when the post ends sooner).
    nexts = tokens.select("post_id", "idx", "word", *[F.lead("word", i).over(w).alias(f"_next{i}")
                                                     for i in range(1, max_words)])
    grams = []
    for k in range(1, max_words + 1):
        following = [F.col(f"_next{i}") for i in range(1, k)]
        complete = following[-1].isNotNull() if following else F.lit(True)
        grams.append(F.struct(F.lit(k).alias("n_words"),
                              F.when(complete, F.concat_ws(" ", F.col("word"), *following)).alias("phrase")))
    with_grams = nexts.select("post_id", "idx", "word", F.explode(F.array(*grams)).alias("_g")).select(
        "post_id", "idx", "word", "_g.n_words", "_g.phrase"
    )
    matched = with_grams.filter(F.col("phrase").isNotNull()).join(sized(g, "gazetteer"), ["phrase", "n_words"], "left")
    best = matched.groupBy("post_id", "idx", "word").agg(
        F.max(F.when(F.col("entity_class").isNotNull(), F.struct("n_words", "entity_class"))).alias("_m")
    )
    per_post = best.groupBy("post_id").agg(
        F.array_sort(F.collect_list(F.struct("idx", "word", "_m"))).alias("_toks")
    )
    state0 = F.struct(
        F.lit(0).alias("next"), F.lit(None).cast("string").alias("cls"), F.lit(0).alias("start"),
        F.array().cast("array<struct<idx:int,word:string,entity_class:string,start:int>>").alias("out"),
    )

    def step(s, x):
        take = (x["idx"] >= s["next"]) & x["_m"].isNotNull()
        covered = x["idx"] < s["next"]
        cls = F.when(take, x["_m"]["entity_class"]).when(covered, s["cls"]).otherwise(F.lit("O"))
        start = F.when(take, x["idx"]).when(covered, s["start"]).otherwise(x["idx"])
        nxt = F.when(take, x["idx"] + x["_m"]["n_words"]).otherwise(s["next"])
        item = F.struct(x["idx"].alias("idx"), x["word"].alias("word"), cls.alias("entity_class"), start.alias("start"))
        return F.struct(nxt.alias("next"), cls.alias("cls"), start.alias("start"),
                        F.concat(s["out"], F.array(item)).alias("out"))

    scanned = per_post.select("post_id", F.aggregate("_toks", state0, step)["out"].alias("_out"))
    return scanned.select("post_id", F.explode("_out").alias("_t")).select(
        "post_id", "_t.idx", "_t.word", "_t.entity_class", "_t.start"
    )
