"""Feed parsing, merging, stored-table writers and streaming jobs (made-up feed lines)."""

import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from lexidrift.functions.dates import parse_post_date
from lexidrift.plans import jobs
from lexidrift.sources import resources as R

FEED = "line_id long, batch_id long, line_no int, received_at timestamp, line string"


def _feed(spark, lines):
    rows = [(i, b, n, None, line) for i, (b, n, line) in enumerate(lines)]
    return spark.createDataFrame(rows, FEED).withColumn("received_at", F.to_timestamp(F.lit("2026-05-01 00:00:00")))


# Invented feed lines, some deliberately malformed.
LINES = [
    (1, 0, '"4","101","Thu Apr 30 20:04:07 PDT 2026","NO_QUERY","pat","say ""hi"", ok"'),
    (1, 1, '﻿"","102","2026-02-01T10:00:00Z","q","a","x"\r'),
    (1, 2, '"positive","103","d","q","a","x"'),
    (1, 3, '"4","1x","d","q","a","x"'),
    (1, 4, '"4","104","d","q","a"'),
    (1, 5, '"4","105","d","q","a","x","y"'),
    (1, 6, ''),
    (1, 7, '"4","106","d","q","a","unbalanced'),
    (1, 8, '4,107,d,q,a,plain text'),
    (1, 9, '"4","99999999999","d","q","a","x"'),
    (1, 0, '"4","101","Thu Apr 30 20:04:07 PDT 2026","NO_QUERY","pat","say ""hi"", ok"'),
]


def test_word_lists_last_line_wins(spark):
    lines = spark.createDataFrame(
        [(1, "slang", 0, " Thx :: thanks \r"), (2, "slang", 1, "thx::thank you\r"), (3, "slang", 2, "thx::ta"),
         (4, "slang", 3, "nokey"), (5, "dictionary", 0, ",5"), (6, "dictionary", 1, " cool ,3\r"),
         (7, "stop_words", 0, "it \r"), (8, "stop_words", 1, "   ")],
        "entry_id long, list_name string, line_no int, line string")
    out = sorted((r.list_name, r.word, r.replacement) for r in R.read_word_lists(lines).collect())
    assert out == [("dictionary", "cool", None), ("slang", "Thx", "thanks"), ("slang", "thx", "ta"),
                   ("stop_words", "it", None)]


def test_learned_lexicon_files_round_trip(spark, data_root):
    back = jobs.write_learned_lexicon(spark, f"{data_root}/sf0.01")
    from lexidrift.plans.corpus import Corpus
    c = Corpus.load(spark, f"{data_root}/sf0.01")
    share = c.share.select("period", "label_source", F.lit("avg").alias("method"), "word", "top_tag", "score", "support")
    pmi = c.pmi.select("period", "label_source", F.lit("pmi").alias("method"), "word", "top_tag", "score", "support")
    assert rows_of(back) == rows_of(share.unionByName(pmi))


def test_short_csv_round_trip(spark, data_root):
    from lexidrift.plans.corpus import Corpus
    c = Corpus.load(spark, f"{data_root}/sf0.001")
    rows = jobs.short_rows(c)
    back = jobs.write_scored_short(spark, f"{data_root}/sf0.001")
    assert rows_of(back) == rows_of(rows)


def test_a_date_is_trimmed_once(spark, capsys):
    spark.range(1).select(parse_post_date(F.col("id").cast("string")).alias("ts")).explain()
    assert capsys.readouterr().out.count("regexp_replace") == 1


def test_merged_posts_are_stored_before_months_are_compared(spark, tmp_path, capsys):
    posts = spark.sql("select 1L as post_id, 4 as gold, '2026-01-01T00:00:00Z' as post_date, 'q' as query, 'a' as author, 'x' as text, "
                      "timestamp'2026-01-01 00:01:00' as ingested_at")
    posts.write.parquet(str(tmp_path / "posts.parquet"))
    _feed(spark, LINES).write.parquet(str(tmp_path / "post_feed.parquet"))
    before, after = jobs._posts_before_and_after_feed(spark, str(tmp_path))
    assert (before.count(), after.count()) == (1, 5)
    capsys.readouterr()
    after.explain()
    assert "Aggregate" not in capsys.readouterr().out
