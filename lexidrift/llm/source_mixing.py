"""Weight documents so that a mix of domains reaches target token totals.

A document need not belong to one domain: a naive Bayes classifier, counted from a
labelled table, gives each document a posterior over domains.  Bounded least squares,
solved by Newton steps on its dual, then finds a rate for each document (how often to
use it; never negative) such that the expected tokens of each domain match its target.

Every step is a DataFrame query.  A round of the fit is one aggregation: the rates
follow from one number per domain, so no rates are stored between rounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexidrift.llm.storage import RunFolder

# Words share this many feature buckets, so the weights have a fixed size.
BUCKETS = 4096
# A document is judged as if it had at most this many words; more would make every posterior 0 or 1.
EVIDENCE_WORDS = 20.0
MAX_ROUNDS = 60
# Share of all wanted tokens by which the fit may miss its best answer.
TOLERANCE = 1e-6
# Weight of keeping rates near 1, against that of meeting the targets.
CLOSENESS = 1e-4
_WHITE_SPACE = "[ \\t\\n\\x0B\\f\\r]+"


@dataclass(frozen=True)
class DomainModel:
    """``weights``: a row per bucket with the log-probability of the bucket in each domain (``w0``, ``w1``, ...)."""

    domains: tuple[str, ...]
    priors: tuple[float, ...]
    weights: DataFrame


def _words(table: DataFrame, *keep: str) -> DataFrame:
    """One row per word with its bucket; a text without words has none."""
    words = F.explode(F.split(F.lower(F.col("text").cast("string")), _WHITE_SPACE))
    return (table.select(*keep, words.alias("word")).filter("word <> ''")
            .select(*keep, F.pmod(F.xxhash64("word"), F.lit(BUCKETS)).cast("int").alias("bucket")))


def fit_domains(labelled: DataFrame, folder: RunFolder) -> DomainModel:
    """Count the words of ``labelled`` (``text``, ``domain``; rows without a domain are ignored); without any there are no domains."""
    counts = folder.keep(_words(labelled.filter("domain is not null").withColumn("domain", F.col("domain").cast("string")), "domain")
                         .groupBy("domain", "bucket").count(), "domain-words")
    totals = {r["domain"]: r["n"] for r in counts.groupBy("domain").agg(F.sum("count").alias("n")).collect()}
    if not totals:
        return DomainModel((), (), counts)
    domains = tuple(sorted(totals))
    per_bucket = [F.log((F.coalesce(F.sum(F.when(F.col("domain") == d, F.col("count"))), F.lit(0)) + 0.5)
                        / F.lit(totals[d] + 0.5 * BUCKETS)).alias(f"w{k}") for k, d in enumerate(domains)]
    buckets = labelled.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    weights = folder.keep(buckets.join(counts, "bucket", "left").groupBy("bucket").agg(*per_bucket), "domain-weights")
    words = sum(totals.values())
    return DomainModel(domains, tuple(totals[d] / words for d in domains), weights)


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``doc_id``, ``n_tokens`` (words) and ``posterior`` (an array in the order of ``model.domains``).

    Rows with the same ``doc_id`` count as one document.  A document without words has
    the prior as its posterior.
    """
    sums = [F.sum(f"w{k}").alias(f"s{k}") for k in range(len(model.domains))]
    # The weights have BUCKETS rows for any input.
    scored = _words(docs, "doc_id").join(F.broadcast(model.weights), "bucket").groupBy("doc_id").agg(F.count("*").alias("n"), *sums)
    power = F.least(F.col("n"), F.lit(EVIDENCE_WORDS)) / F.col("n")
    logits = F.array(*[F.col(f"s{k}") * power + float(np.log(p)) for k, p in enumerate(model.priors)])
    odds = F.transform("logits", lambda x: F.exp(x - F.array_max("logits")))
    found = (scored.select("doc_id", "n", logits.alias("logits")).select("doc_id", "n", odds.alias("odds"))
             .select("doc_id", "n", F.transform("odds", lambda x: x / F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)).alias("p")))
    wordless = docs.select("doc_id").distinct().filter("doc_id is not null")
    return wordless.join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("n", F.lit(0)).alias("n_tokens"),
        F.coalesce("p", F.array(*map(F.lit, model.priors))).alias("posterior"))


def tempered_targets(available: dict[str, float], exponent: float = 0.7) -> dict[str, float]:
    """Targets that lift small domains: shares are raised to ``exponent``, at a total that asks no domain for less than it has."""
    lifted = {d: n ** exponent for d, n in available.items() if n > 0}
    scale = max((available[d] / x for d, x in lifted.items()), default=0.0)
    return {d: scale * lifted.get(d, 0.0) for d in available}


def fit_rates(posteriors: DataFrame, domains: tuple[str, ...], targets: dict[str, float], lowest: float = 0.0) -> Column:
    """Rates (an expression over ``posteriors``) whose expected domain totals match ``targets`` by least squares.

    Minimises the weighted squared distance of the totals from the targets, plus a small share
    (``CLOSENESS``) of the squared distance of the rates from 1, so that there is one best answer
    even if the targets cannot be met.  The dual problem has one number per domain; these numbers
    move all rates, and raising the moved rates to ``lowest`` gives the answer.  Each round takes a
    Newton step on the dual, with the overlap of the domains in documents above the bound, and
    halves it for as long as it would overshoot.
    """
    size = len(domains)
    wanted = np.array([float(targets.get(d, 0.0)) for d in domains])
    p, n = F.col("posterior"), F.col("n_tokens")
    pairs = [(a, b) for a in range(size) for b in range(a, size)]

    def symmetric(sums: Sequence[float | None]) -> np.ndarray:
        matrix = np.zeros((size, size))
        for (a, b), value in zip(pairs, sums, strict=True):
            matrix[a, b] = matrix[b, a] = float(value or 0.0)
        return matrix

    def moved(moves: np.ndarray) -> Column:
        return F.lit(1.0) - sum((p[k] * float(m) for k, m in enumerate(moves)), F.lit(0.0))

    def measure(moves: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Distance left, domain totals, and overlap of the domains in documents above the bound."""
        at = posteriors.select("posterior", "n_tokens", moved(moves).alias("free")).withColumn("rate", F.greatest("free", F.lit(lowest)))
        rate, free = F.col("rate"), F.col("free")
        sums = at.agg(F.sum(n * rate * (free - rate / 2)), *[F.sum(n * p[k] * rate) for k in range(size)],
                      *[F.sum(F.when(free > lowest, n * p[a] * p[b])) for a, b in pairs]).first()
        distance, *sums = [float(x or 0.0) for x in sums]
        return distance, np.array(sums[:size]), symmetric(sums[size:])

    moves = np.zeros(size)
    whole = symmetric(posteriors.agg(*[F.sum(n * p[a] * p[b]) for a, b in pairs]).first())

    def left(distance: float, moves: np.ndarray) -> float:
        return distance + wanted @ moves + CLOSENESS / 2 * moves @ whole @ moves

    distance, reached, overlap = measure(moves)
    length = 1.0
    for _ in range(MAX_ROUNDS):
        gradient = reached - wanted - CLOSENESS * whole @ moves
        step = np.linalg.pinv(overlap + CLOSENESS * whole, hermitian=True) @ gradient
        if np.abs(gradient).max() <= TOLERANCE * max(1.0, wanted.sum()):
            break
        tried = moves + length * step
        then = measure(tried)
        if left(then[0], tried) <= left(distance, moves) - 1e-4 * length * (gradient @ step):
            moves, (distance, reached, overlap), length = tried, then, 1.0
        else:
            length /= 2
    return F.greatest(F.lit(lowest), moved(moves))


def mix_sources(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None, lowest: float = 0.0) -> DataFrame:
    """Fit a rate for every document.

    ``labelled`` (``text``, ``domain``) trains the classifier; ``targets`` maps domains to
    token totals (default: ``tempered_targets`` of what ``docs`` holds).  Returns ``doc_id``,
    ``n_tokens``, ``domain`` (the likeliest), ``posterior`` (a map) and ``rate``, one row per
    distinct ``doc_id``; rows without one are ignored.  Documents without words keep a rate
    but add no tokens.  ``lowest`` is the smallest rate allowed.  Without labelled words there
    are no domains to balance: every rate is 1, ``domain`` is null and ``posterior`` empty.
    """
    folder = RunFolder(docs.sparkSession, "source-mixing")
    model = fit_domains(labelled, folder)
    if not model.domains:
        sizes = _words(docs, "doc_id").groupBy("doc_id").agg(F.count("*").alias("n"))
        return docs.select("doc_id").distinct().filter("doc_id is not null").join(sizes, "doc_id", "left").select(
            "doc_id", F.coalesce("n", F.lit(0)).alias("n_tokens"), F.lit(None).cast("string").alias("domain"),
            F.create_map().cast("map<string,double>").alias("posterior"), F.lit(max(1.0, lowest)).alias("rate"))
    posteriors = folder.keep(domain_posteriors(docs, model), "posteriors")
    if targets is None:
        have = posteriors.agg(*[F.coalesce(F.sum(F.col("n_tokens") * F.col("posterior")[k]), F.lit(0.0))
                                for k in range(len(model.domains))]).first()
        targets = tempered_targets(dict(zip(model.domains, have, strict=True)))
    rate = fit_rates(posteriors, model.domains, targets, lowest)
    names = F.array(*map(F.lit, model.domains))
    likeliest = F.element_at(names, F.array_position("posterior", F.array_max("posterior")).cast("int"))
    return posteriors.select("doc_id", "n_tokens", likeliest.alias("domain"),
                             F.map_from_arrays(names, "posterior").alias("posterior"), rate.alias("rate"))


def apply_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` as often as its rate says, on average.

    A rate of 2.3 gives two rows, or three for three documents in ten, chosen by a hash of
    ``doc_id``.  Rows without a rate stay as they are.  Returns the columns of ``docs``.
    """
    chance = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    times = rates.select("doc_id", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).alias("times"))
    packed = docs.select("doc_id", F.struct("*").alias("document"))
    return (packed.join(times, "doc_id", "left").withColumn("times", F.coalesce("times", F.lit(1)).cast("int"))
            .select("document", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("document.*"))
