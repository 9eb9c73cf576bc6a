"""Score documents by the cross-entropy difference of two language models.

A bigram model of a target corpus and one of the whole corpus share a vocabulary
(the words that several target documents use), their order and their smoothing.  A
document's score is its loss per token under the target model minus that under the
background model: the lower, the more it reads like the target.  Both models leave
out the document that is being scored, so that documents of the target corpus do not
look typical because they were counted.

No task holds a whole model.  Texts are dealt into blocks of bounded size; a block asks
once for the numbers of its words and once for the counts of its bigrams, by a join on
the word or bigram, and then scores its texts with the answers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lexidrift.llm.storage import RunFolder
from lexidrift.llm.words import alphanumeric_words, text_column

# Words outside the vocabulary are one token, so no token is lost.
MIN_DOCUMENTS = 2
BOUNDARY, OTHER, FIRST_WORD = 0, 1, 2
# Weight of the estimate from words alone, in observations.
SMOOTHING = 50.0
MODELS = ("target", "background")
# Bytes of text from which a block is full.
BLOCK_BYTES = 8 << 20
# Words are numbered within this many groups at once.
NUMBER_GROUPS = 1024


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the ``block`` of each text; a block is a run of rows of one task."""
    first, filled = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = filled + np.cumsum(sizes)
        filled = int(ends[-1]) if len(ends) else filled
        yield batch.append_column("block", pa.array(first + (ends - sizes) // BLOCK_BYTES, pa.int64()))


def _block_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each block and how many of its target texts hold them."""
    block, words, in_target = None, set(), Counter()

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"block": pa.array([block] * len(words), pa.int64()), "word": pa.array(words, pa.binary()),
                                           "n": pa.array([in_target[w] for w in words], pa.int64())})

    for batch in batches:
        for text, at, is_target in zip(text_column(batch), batch.column("block").to_pylist(), batch.column("is_target").to_pylist(), strict=True):
            if at != block:
                if words:
                    yield found()
                block, words, in_target = at, set(), Counter()
            own = set(alphanumeric_words(text))
            words |= own
            if is_target:
                in_target.update(own)
    if words:
        yield found()


def fit_vocabulary(words: DataFrame) -> DataFrame:
    """All words that ``MIN_DOCUMENTS`` target texts or more hold, with a ``token`` number for each.

    A word of a single target document would make that document look typical and all others odd.
    """
    held = words.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_DOCUMENTS)
    group = F.pmod(F.xxhash64("word"), F.lit(NUMBER_GROUPS))
    place = F.row_number().over(Window.partitionBy("group").orderBy("word")) - 1
    return held.select("word", group.alias("group")).select("word", (place * NUMBER_GROUPS + F.col("group") + FIRST_WORD).cast("int").alias("token"))


def _number_words(texts: pa.Table, known: pa.Table) -> pa.Table:
    """Token numbers of the texts of a block, each with a boundary at its end."""
    ids = dict(zip(known["word"].to_pylist(), known["token"].to_pylist(), strict=True))
    tokens = [np.array([*[ids.get(w, OTHER) for w in alphanumeric_words(text)], BOUNDARY], np.int32) for text in text_column(texts)]
    return texts.select(["doc_id", "is_target", "block"]).append_column("n_tokens", pa.array(map(len, tokens), pa.int64())).append_column(
        "tokens", pa.array([t.tobytes() for t in tokens], pa.binary()))


class Grams:
    """Single tokens and bigrams of some texts, with their counts in all of these texts and in the target ones.

    ``single`` and ``pair`` give, for each token, the place in ``grams`` of the token and of the
    bigram that ends with it; ``before`` is the place of the token before it.  The boundary at the
    end of a text also stands before its first token.
    """

    def __init__(self, texts: pa.Table):
        tokens = np.frombuffer(b"".join(texts["tokens"].to_pylist()), np.int32).astype(np.int64)
        self.sizes = texts["n_tokens"].to_numpy()
        self.in_target = texts["is_target"].to_numpy().astype(np.int64)
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        ends = np.cumsum(self.sizes)
        self.before = np.arange(len(tokens)) - 1
        self.before[ends - self.sizes] = ends - 1
        self.grams, place, n = np.unique(np.concatenate([-1 - tokens, tokens[self.before] << 32 | tokens]), return_inverse=True, return_counts=True)
        self.single, self.pair = place[:len(tokens)], place[len(tokens):]
        self.counts = {"target": np.bincount(place, np.tile(self.in_target[self.text], 2), len(n)).astype(np.int64), "background": n.astype(np.int64)}

    def own_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each token, and the bigram that ends with it, occurs in its own text."""
        found = []
        for place in (self.single, self.pair):
            _, same, n = np.unique(self.text * len(self.grams) + place, return_inverse=True, return_counts=True)
            found.append(n[same])
        return found[0], found[1]


def _block_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grams of each block with their counts."""
    def counted(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        grams = Grams(pa.Table.from_batches(parts))
        return pa.RecordBatch.from_pydict({"block": np.full(len(grams.grams), parts[0]["block"][0].as_py()), "gram": grams.grams, **grams.counts})

    held: list[pa.RecordBatch] = []
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for start, end in zip(edges, edges[1:], strict=False):
            if start == end:
                continue
            if held and held[0]["block"][0].as_py() != blocks[start]:
                yield counted(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield counted(held)


def _score_block(totals: dict[str, int], width: int):
    """Losses of the texts of a block; ``elsewhere`` has the counts of those of its grams that other blocks hold too."""
    def run(texts: pa.Table, elsewhere: pa.Table) -> pa.Table:
        grams = Grams(texts)
        own_single, own_pair = grams.own_counts()
        place = np.searchsorted(grams.grams, elsewhere["gram"].to_numpy())
        columns = {"doc_id": texts["doc_id"], "n_tokens": texts["n_tokens"]}
        for model in MODELS:
            counts = grams.counts[model]
            counts[place] = elsewhere[model].to_numpy()
            # The text itself is left out of each model that has counted it.
            out = grams.in_target[grams.text] if model == "target" else 1
            single = counts[grams.single] - out * own_single
            unigram = (single + 1.0) / (totals[model] - out * grams.sizes[grams.text] + width)
            chance = (counts[grams.pair] - out * own_pair + SMOOTHING * unigram) / (single[grams.before] + SMOOTHING)
            columns[f"{model}_loss"] = pa.array(np.bincount(grams.text, -np.log(chance), len(grams.sizes)) / grams.sizes)
        return pa.table(columns)

    return run


def score_cross_entropy(docs: DataFrame) -> DataFrame:
    """Score every document of ``docs`` against those of its rows where ``is_target`` is true.

    Returns a row per input row: ``doc_id``, ``n_tokens`` (words and an end token),
    ``target_loss`` and ``background_loss`` (nats per token) and ``score``, their
    difference.  The background model counts all of ``docs``.  A null, empty or wordless
    text is scored on its end token alone.
    """
    folder = RunFolder(docs.sparkSession, "lm-scoring")
    docs = docs.select("doc_id", F.coalesce("is_target", F.lit(False)).alias("is_target"), F.col("text").cast("string").alias("text"))
    texts = folder.keep(docs.mapInArrow(_deal, StructType([*docs.schema, StructField("block", LongType())])), "texts")
    words = folder.keep(texts.mapInArrow(_block_words, "block long, word binary, n long"), "words")
    known = folder.keep(fit_vocabulary(words), "vocabulary")
    kept = StructType([texts.schema[c] for c in ("doc_id", "is_target", "block")]).add("n_tokens", "long").add("tokens", "binary")
    numbered = folder.keep(texts.groupBy("block").cogroup(words.join(known, "word").select("block", "word", "token").groupBy("block"))
                           .applyInArrow(_number_words, kept), "tokens")
    sums = numbered.agg(F.sum(F.when(F.col("is_target"), F.col("n_tokens"))).alias("target"), F.sum("n_tokens").alias("background")).first()

    everywhere = Window.partitionBy("gram")
    # A gram of one block only has the counts that the block finds itself.
    elsewhere = (numbered.mapInArrow(_block_grams, "block long, gram long, target long, background long")
                 .select("block", "gram", F.col("background").alias("own"), *[F.sum(m).over(everywhere).alias(m) for m in MODELS])
                 .filter(F.col("background") > F.col("own")).drop("own"))
    fields = StructType([texts.schema["doc_id"]]).add("n_tokens", "long").add("target_loss", "double").add("background_loss", "double")
    score = _score_block({m: sums[m] or 0 for m in MODELS}, known.count() + FIRST_WORD)
    return (numbered.groupBy("block").cogroup(elsewhere.groupBy("block")).applyInArrow(score, fields)
            .withColumn("score", F.col("target_loss") - F.col("background_loss")))
