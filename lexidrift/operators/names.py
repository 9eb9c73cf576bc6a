"""Names that no gazetteer lists, found by how names are written and where they stand.

The gazetteer labels running text, and a tagger learns from these labels what a name looks
like.  It must not learn which words are names, as it would then know only the listed ones.
So every word that could be a name is shown to it as the same symbol: any word with a capital
within a sentence, and a first word that the text does not usually write in lower case.  All
other words stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexidrift.functions.text import trim_white_space
from lexidrift.operators import entities, tagging
from lexidrift.session import sized

NAME, OTHER = "NAME", "O"
# Stand for words that could be names, within a sentence and at its start, where all words have capitals.
CAPITAL, FIRST_CAPITAL = "<capital>", "<first capital>"
# The last letters of a name tell its class if this many listed names share them.
ENDING_NAMES = 3


def split_gazetteer(gazetteer: DataFrame, every: int = 3) -> tuple[DataFrame, DataFrame]:
    """Known and held-out entries: a phrase is held out if its smallest ``entry_id`` is a multiple of ``every``."""
    first = F.min("entry_id").over(Window.partitionBy(entities.normal_phrase(F.col("phrase"))))
    marked = gazetteer.withColumn("_held", F.coalesce(first % every == 0, F.lit(False)))
    return marked.filter(~F.col("_held")).drop("_held"), marked.filter("_held").drop("_held")


def listed_classes(rows: DataFrame, gazetteer: DataFrame, max_words: int) -> DataFrame:
    """The class of each token that a phrase of the gazetteer covers, else ``O``, and where the phrase starts."""
    tokens = rows.select(F.col("sentence_id").alias("post_id"), F.col("position").alias("idx"),
                         F.coalesce(tagging.plain_word(F.col("word")), F.lit("")).alias("word"))
    return entities.tag_entities(tokens, gazetteer, max_words).select(
        F.col("post_id").alias("sentence_id"), F.col("idx").alias("position"), "entity_class", "start")


def _capital() -> Column:
    return F.coalesce(trim_white_space(F.col("word")).rlike(r"^\p{Lu}"), F.lit(False))


def usual_lower(rows: DataFrame) -> DataFrame:
    """Words that stand in lower case at least as often as with a capital, sentence starts aside: ``plain``."""
    within = rows.filter("position > 0 and word is not null").select(tagging.plain_word(F.col("word")).alias("plain"), _capital().alias("capital"))
    return within.groupBy("plain").agg(F.avg(F.col("capital").cast("int")).alias("share")).filter("share <= 0.5").select("plain")


def hide_names(rows: DataFrame, lower: DataFrame) -> DataFrame:
    """``sentence_id, position, word`` with a symbol in place of each word that could be a name."""
    plain = tagging.plain_word(F.col("word"))
    marked = rows.select("sentence_id", "position", "word", plain.alias("plain")).join(lower.withColumn("_lower", F.lit(True)), "plain", "left")
    symbol = F.when(F.col("position") > 0, CAPITAL).when(F.col("_lower").isNull(), FIRST_CAPITAL)
    return marked.select("sentence_id", "position", F.coalesce(F.when(_capital(), symbol), "plain").alias("word"))


def name_classes(words: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """A class for each distinct ``plain`` word: the commonest one of listed names that end alike.

    The longest ending that enough names share decides; ties go to the lower class.
    """
    def endings(word: str) -> Column:
        return F.explode(F.expr(f"transform(sequence(0, least({tagging.LONGEST_ENDING}, length({word}))), k -> right({word}, k))")).alias("ending")

    listed = entities.normalize_gazetteer(gazetteer).filter("entity_class is not null")
    votes = listed.select("entity_class", endings("phrase")).groupBy("ending", "entity_class").count()
    chosen = votes.groupBy("ending").agg(F.sum("count").alias("n"), F.min(F.struct(-F.col("count"), "entity_class")).alias("best"))
    chosen = chosen.filter((F.col("n") >= ENDING_NAMES) | (F.col("ending") == "")).select("ending", F.col("best.entity_class").alias("guess"))
    return (words.select("plain").distinct().select("plain", endings("plain")).join(sized(chosen, "name_endings"), "ending")
            .groupBy("plain").agg(F.max_by("guess", F.length("ending")).alias("guess")))


def find_names(learn: DataFrame, rows: DataFrame, gazetteer: DataFrame, max_words: int) -> DataFrame:
    """Classes of the tokens of ``rows``, listed or not: ``sentence_id, position, word, listed, entity_class``.

    ``learn`` and ``rows`` have ``sentence_id, position, word``, with positions from 0.  ``listed`` is true where a
    phrase of the gazetteer covers the token; its class is then that phrase's.  Elsewhere the tagger decides, and
    ``O`` means no name.  With an empty gazetteer nothing is a name.
    """
    lower = sized(usual_lower(learn), "usual_lower")
    label = F.when(F.col("entity_class") == OTHER, OTHER).otherwise(NAME).alias("tag")
    labelled = hide_names(learn, lower).join(listed_classes(learn, gazetteer, max_words), ["sentence_id", "position"])
    tagger = tagging.fit_tagger(labelled.select("sentence_id", "position", "word", label))
    verdicts = tagging.tag_sentences(hide_names(rows, lower), tagger)

    plain = rows.select("sentence_id", "position", "word", tagging.plain_word(F.col("word")).alias("plain"))
    listed = F.col("entity_class") != OTHER
    return (plain.join(listed_classes(rows, gazetteer, max_words), ["sentence_id", "position"])
            .join(verdicts, ["sentence_id", "position"]).join(name_classes(plain, gazetteer), "plain", "left")
            .select("sentence_id", "position", "word", listed.alias("listed"),
                    F.when(listed, F.col("entity_class")).when(F.col("tag") == NAME, F.coalesce("guess", F.lit(OTHER)))
                    .otherwise(OTHER).alias("entity_class")))


def names_found(found: DataFrame, held_out: DataFrame, max_words: int) -> DataFrame:
    """Per class, how many held-out phrases occur in the tagged rows and the share of them that was found at least once.

    A phrase is found where any of its words is taken for a name.  Phrases that the text writes like common
    nouns, as it does with many product names, count as missed.  The row with a null class counts all phrases.
    """
    truth = listed_classes(found, held_out, max_words).filter(F.col("entity_class") != OTHER).withColumnRenamed("entity_class", "true_class")
    word = F.struct("position", tagging.plain_word(F.col("word")).alias("word"))
    places = (found.filter("not listed").join(truth, ["sentence_id", "position"]).groupBy("true_class", "sentence_id", "start")
              .agg(F.array_sort(F.collect_list(word))["word"].alias("phrase"), F.max((F.col("entity_class") != OTHER).cast("int")).alias("hit")))
    phrases = places.groupBy("true_class", "phrase").agg(F.max("hit").alias("hit"))
    return (phrases.rollup("true_class").agg(F.count("*").alias("n_phrases"), F.avg("hit").alias("share_found"))
            .withColumnRenamed("true_class", "entity_class"))
