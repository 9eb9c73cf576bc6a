"""A part-of-speech tagger that reads whole sentences, learnt from tagged ones.

A tag is judged by how well it suits the word and the two tags before it; the best
sequence for the whole sentence wins (Viterbi search over a trigram model).  What suits a
word comes from the tags seen with it, filled up with those of words that end alike, so
words never seen in training are judged by their ending.

The word tables grow with the training text, so they stay tables and are joined with the
words to tag.  Only the counts of tag sequences travel to the tasks: there are at most as
many as the cube of the number of tags.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexidrift.functions.tags import DEFAULT_TAG
from lexidrift.functions.text import trim_white_space
from lexidrift.session import sized

# Stands before the first word of a sentence.
START = "^"
# Words seen at most this often show how rare words end.
RARE = 10
LONGEST_ENDING = 4
# An ending counts if this many words have it.
ENDING_WORDS = 5
# The ending of a word weighs as much as this many sightings of the word.
ENDING_WEIGHT = 0.5
# Tags with a smaller share of a word's evidence are not tried.
LEAST_SHARE = 0.002
# Weights of the last two tags, the last tag and no context in the chance of the next tag.
CONTEXT_WEIGHTS = (0.6, 0.35, 0.05)
# Sentences that a task tags together.
SENTENCES_AT_ONCE = 1000


def plain_word(word: Column) -> Column:
    """The form in which words are compared: trimmed and lower-cased."""
    return F.lower(trim_white_space(word))


@dataclass
class Tagger:
    """``words`` (word, tag, n), ``endings`` (ending, tag, share) and counts of up to three tags in a row."""

    words: DataFrame
    endings: DataFrame
    sequences: dict[tuple[str, ...], int]


def fit_tagger(tagged: DataFrame) -> Tagger:
    """Learn from ``tagged`` (``sentence_id, position, word, tag``); rows without a tag only break the sequence."""
    rows = tagged.select("sentence_id", "position", plain_word(F.col("word")).alias("word"), "tag")
    words = sized(rows.filter("tag is not null").groupBy("word", "tag").agg(F.count("*").alias("n")), "tagger_words")

    rare = words.withColumn("_all", F.sum("n").over(Window.partitionBy("word"))).filter(F.col("_all") <= RARE)
    ends = rare.select("tag", F.explode(F.expr(f"transform(sequence(0, least({LONGEST_ENDING}, length(word))), k -> right(word, k))")).alias("ending"))
    by_ending = Window.partitionBy("ending")
    endings = (ends.groupBy("ending", "tag").agg(F.count("*").alias("_n")).withColumn("_all", F.sum("_n").over(by_ending))
               .filter((F.col("_all") >= ENDING_WORDS) | (F.col("ending") == "")).select("ending", "tag", (F.col("_n") / F.col("_all")).alias("share")))

    order = Window.partitionBy("sentence_id").orderBy("position")
    before = [F.when(F.row_number().over(order) <= k, START).otherwise(F.lag("tag", k).over(order)) for k in (2, 1)]
    counted = rows.select(*[b.alias(f"t{k}") for k, b in enumerate(before)], F.col("tag").alias("t2")).groupBy("t0", "t1", "t2").count().collect()
    sequences: Counter[tuple[str, ...]] = Counter()
    for *tags, n in counted:
        for k in range(3):
            if None not in tags[k:]:
                sequences[tuple(tags[k:])] += n
    return Tagger(words, sized(endings, "tagger_endings"), dict(sequences))


def candidate_tags(words: DataFrame, tagger: Tagger) -> DataFrame:
    """For each distinct ``word``, the tags that may suit it and how much more usual they are with it than overall."""
    distinct = words.select("word").distinct()
    known_endings = tagger.endings.select("ending").distinct()
    ending = (distinct.select("word", F.explode(F.expr(f"transform(sequence(0, least({LONGEST_ENDING}, length(word))), k -> right(word, k))")).alias("ending"))
              .join(known_endings, "ending").groupBy("word").agg(F.max_by("ending", F.length("ending")).alias("ending")))
    evidence = (distinct.join(tagger.words, "word").select("word", "tag", F.col("n").cast("double").alias("n"))
                .unionByName(ending.join(tagger.endings, "ending").select("word", "tag", (F.col("share") * ENDING_WEIGHT).alias("n"))))
    total = sum(n for tags, n in tagger.sequences.items() if len(tags) == 1)
    usual = {tags[0]: n / total for tags, n in tagger.sequences.items() if len(tags) == 1}
    overall = F.create_map(*[F.lit(x) for item in usual.items() for x in item]) if usual else F.lit(None).cast("map<string,double>")
    share = F.col("n") / F.sum("n").over(Window.partitionBy("word"))
    return (evidence.groupBy("word", "tag").agg(F.sum("n").alias("n")).withColumn("share", share).filter(F.col("share") >= LEAST_SHARE)
            .groupBy("word").agg(F.sort_array(F.collect_list(F.struct("tag", F.log(F.col("share") / overall[F.col("tag")]).alias("weight")))).alias("tags")))


def tag_chances(sequences: dict[tuple[str, ...], int]) -> Callable[[str, str, str], float]:
    """Log chance of a tag after two others, from counts of longer and shorter sequences."""
    starts: Counter[tuple[str, ...]] = Counter()
    for tags, n in sequences.items():
        starts[tags[:-1]] += n
    known: dict[tuple[str, str, str], float] = {}

    def chance(*tags: str) -> float:
        if tags not in known:
            parts = [weight * sequences.get(tags[k:], 0) / starts[tags[k:-1]] for k, weight in enumerate(CONTEXT_WEIGHTS) if starts[tags[k:-1]]]
            known[tags] = math.log(sum(parts) + 1e-12)
        return known[tags]

    return chance


def _first_best(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest of each group of neighbouring values, and the first place in the group that has it."""
    starts = np.cumsum(sizes) - sizes
    highest = np.maximum.reduceat(values, starts)
    hits = np.flatnonzero(values == np.repeat(highest, sizes))
    _, first = np.unique(np.repeat(np.arange(len(sizes)), sizes)[hits], return_index=True)
    return highest, hits[first] - starts


def _chances_by_number(names: list[str], chance: Callable[[str, str, str], float]) -> Callable[..., np.ndarray]:
    """``chance`` for arrays of tags given by their place in ``names``; each triple is worked out once."""
    size = len(names)
    known = np.full(size ** 3, np.nan)

    def look_up(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        triples = (first * size + second) * size + third
        new = np.unique(triples[np.isnan(known[triples])])
        known[new] = [chance(names[k // size ** 2], names[k // size % size], names[k % size]) for k in new.tolist()]
        return known[triples]

    return look_up


def best_sequences(lengths: np.ndarray, options: np.ndarray, tags: np.ndarray, weights: np.ndarray, chances: Callable[..., np.ndarray]) -> np.ndarray:
    """The tag of every token, so that the total weight of each sentence is highest; ties go to the option listed first.

    Sentences have ``lengths`` tokens, tokens have ``options``, and options have ``tags`` (numbers; 0 is the
    start) with ``weights``.  All sentences take a step at a time together.
    """
    order = np.argsort(-lengths, kind="stable")
    lengths, starts = lengths[order], (np.cumsum(lengths) - lengths)[order]
    # The start is one more option, the only one of the two places before a sentence.
    tags, weights, first = np.append(tags, 0), np.append(weights, 0.0), np.cumsum(options) - options
    k1 = k2 = np.ones(len(order), np.int64)
    c1 = c2 = np.full(len(order), len(tags) - 1)
    totals, offset, steps, places = np.zeros(len(order)), np.arange(len(order)), [], np.zeros(len(order), np.int64)
    for step in range(lengths[0]):
        n = np.searchsorted(-lengths, -step)  # sentences with a token here; the longest come first
        token = starts[:n] + step
        k1, k2, k3, c1, c2, c3 = k1[:n], k2[:n], options[token], c1[:n], c2[:n], first[token]
        sizes = k1 * k2 * k3
        s = np.repeat(np.arange(n), sizes)
        rest, i = np.divmod(np.arange(len(s)) - np.repeat(np.cumsum(sizes) - sizes, sizes), k1[s])
        j, k = np.divmod(rest, k3[s])
        reached = totals[offset[s] + i * k2[s] + j] + weights[c3[s] + k] + chances(tags[c1[s] + i], tags[c2[s] + j], tags[c3[s] + k])
        totals, back = _first_best(reached, np.repeat(k1, k2 * k3))
        offset = np.cumsum(k2 * k3) - k2 * k3
        steps.append((token, offset, back, k2, k3, c3))
        places[:n] = _first_best(totals, k2 * k3)[1]
        k1, k2, c1, c2 = k2, k3, c2, c3
    chosen = np.zeros(len(options), np.int64)
    following = 0
    for token, offset, back, k2, k3, c3 in reversed(steps):
        n = len(token)
        if following:
            places[:following] = before
        j, k = np.divmod(places[:n], k3)
        chosen[token] = tags[c3 + k]
        before, following = back[offset + places[:n]] * k2 + j, n
    return chosen


def best_tags(candidates: list[list[tuple[str, float]]], chance: Callable[[str, str, str], float]) -> list[str]:
    """The sequence with the highest total weight for one sentence; each word has its tags with their weights."""
    names = [START, *sorted({tag for tags in candidates for tag, _ in tags} - {START})]
    flat = [(names.index(tag), weight) for tags in candidates for tag, weight in tags]
    numbers, weights = (np.array(column) for column in zip(*flat, strict=True))
    found = best_sequences(np.array([len(candidates)]), np.array([len(tags) for tags in candidates]), numbers, weights, _chances_by_number(names, chance))
    return [names[k] for k in found.tolist()]


def tag_sentences(tokens: DataFrame, tagger: Tagger, sentence: str = "sentence_id", position: str = "position", keep: tuple[str, ...] = ()) -> DataFrame:
    """The tag of every token in its sentence: ``sentence``, ``position``, the columns to ``keep``, ``tag``.

    Without any training row every token gets the default tag.
    """
    names = [START, *sorted({tags[-1] for tags in tagger.sequences} | {DEFAULT_TAG})]
    number = F.create_map(*[F.lit(x) for k, name in enumerate(names) for x in (name, k)])
    words = tokens.select(F.col(sentence).alias("s"), F.col(position).alias("p"), F.struct(F.lit(0).alias("_"), *keep).alias("kept"), plain_word(F.col("word")).alias("word"))
    # Tags travel as numbers, as every token brings all that may suit it.
    likely = sized(candidate_tags(words, tagger).select("word", F.transform("tags.tag", lambda tag: number[tag]).alias("tags"), F.col("tags.weight").alias("weights")),
                   "tagger_candidates")
    fallback = [F.coalesce("tags", F.array(F.lit(names.index(DEFAULT_TAG)))).alias("tags"), F.coalesce("weights", F.array(F.lit(0.0))).alias("weights")]
    sentences = (words.join(likely, "word", "left").groupBy("s")
                 .agg(F.sort_array(F.collect_list(F.struct("p", *fallback, "kept"))).alias("tokens")))
    sequences = tagger.sequences

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances = _chances_by_number(names, tag_chances(sequences))
        for batch in batches:
            for at in range(0, batch.num_rows, SENTENCES_AT_ONCE):
                part = batch.slice(at, SENTENCES_AT_ONCE)
                lengths = part.column("tokens").value_lengths().to_numpy()
                places, tags, weights, kept = part.column("tokens").flatten().flatten()
                found = best_sequences(lengths.astype(np.int64), tags.value_lengths().to_numpy().astype(np.int64),
                                       tags.flatten().to_numpy().astype(np.int64), weights.flatten().to_numpy(), chances)
                yield pa.RecordBatch.from_arrays([part.column("s").take(pa.array(np.repeat(np.arange(len(lengths)), lengths))), places, kept,
                                                  pa.array(names).take(pa.array(found))], names=["s", "p", "kept", "tag"])

    types = {name: words.schema[name].dataType.simpleString() for name in ("s", "p", "kept")}
    return (sentences.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in types.items()) + ", tag string")
            .select(F.col("s").alias(sentence), F.col("p").cast("int").alias(position), *[F.col(f"kept.{name}") for name in keep], "tag"))


def compare_taggers(rows: DataFrame, tag_table: DataFrame, tagger: Tagger) -> DataFrame:
    """Test rows with the tag of the plain table and the tag in context: ``sentence_id, position, word, tag_plain, tag_context``."""
    plain = tag_table.select(F.col("word").alias("_word"), F.col("tag").alias("_plain"))
    context = tag_sentences(rows, tagger).withColumnRenamed("tag", "tag_context")
    return (rows.select("sentence_id", "position", "word").join(plain, plain_word(F.col("word")) == F.col("_word"), "left")
            .join(context, ["sentence_id", "position"])
            .select("sentence_id", "position", "word", F.coalesce("_plain", F.lit(DEFAULT_TAG)).alias("tag_plain"), "tag_context"))


def tagger_accuracy(compared: DataFrame, rows: DataFrame) -> DataFrame:
    """Share of test rows that each tagger gets right, per true tag and overall (``tag`` null)."""
    truth = rows.filter("tag is not null").select("sentence_id", "position", "tag")
    right = {name: F.avg((F.col(f"tag_{name}") == F.col("tag")).cast("double")).alias(name) for name in ("plain", "context")}
    return compared.join(truth, ["sentence_id", "position"]).rollup("tag").agg(F.count("*").alias("n_rows"), *right.values())
