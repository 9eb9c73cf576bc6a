"""Judge web pages by their own text and by the sites they come from.

A classifier gives each page a probability of being good.  Pages of one host, and of
one section of a host (the first part of the path), tend to be alike, so their mean
is further evidence.  Sites with few pages say little: each section's mean is shrunk
towards that of its host, and each host's towards the mean of all pages, by as much
as the spread between sites warrants (empirical Bayes).
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexidrift.llm.annotate import annotate_texts
from lexidrift.llm.line_quality import N_FEATURES, lines_of, repeated_words
from lexidrift.llm.storage import RunFolder

FIT_ROWS = 10_000
_HIDDEN = re.compile(rb"(?is)<(script|style|nav|head|footer)\b.*?</\1\s*>|<!--.*?-->")
_BLOCK = re.compile(rb"(?i)</?(?:p|div|br|li|h[1-6]|tr|article|section|ul|ol|table)\b[^>]*>")
_TAG = re.compile(rb"<[^>]*>")


def page_text(page: bytes | None) -> bytes:
    """The visible text of an HTML page, one block per line."""
    text = _TAG.sub(b"", _BLOCK.sub(b"\n", _HIDDEN.sub(b" ", page or b"")))
    return html.unescape(text.decode("utf-8", "replace")).encode("utf-8", "replace")


def text_features(text: bytes | None) -> np.ndarray:
    """Mean looks of the lines, weighted by words, with length and repetition."""
    features, lines, _ = lines_of(text)
    if not lines:
        return np.zeros(N_FEATURES + 3)
    sizes = np.array([len(words) for words in lines], float)
    words = [w for line in lines for w in line]
    mean = sizes @ np.array(features) / sizes.sum()
    return np.r_[mean, min(1.0, len(words) / 50), np.log1p(len(words)) / 10, repeated_words(words) / len(words)]


@dataclass(frozen=True)
class TextClassifier:
    weights: tuple[float, ...]

    def probability(self, text: bytes | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(text_features(text) @ np.array(self.weights), -8, 8))))


def fit_classifier(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> TextClassifier:
    """Logistic regression on at most ``rows`` documents with a ``quality`` of 0 or 1, chosen by hash."""
    chosen = (labels.filter("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def prepare():
        return lambda text: (text_features(text).tobytes(),)

    found = (annotate_texts(docs.join(F.broadcast(chosen), "doc_id"), prepare, [("features", pa.binary())], ["doc_id", "quality"])
             .select("document.quality", "found.features", "document.doc_id").orderBy("doc_id").collect())
    weights = np.zeros(N_FEATURES + 3)
    if not found:
        return TextClassifier(tuple(weights))
    x = np.array([np.frombuffer(r["features"]) for r in found])
    y = np.array([r["quality"] for r in found], float)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(weights)), x.T @ (y - p) - weights)
    return TextClassifier(tuple(weights.tolist()))


def _spread(sites: DataFrame, mean, prior_mean) -> float:
    """Pages that the prior of a site is worth, by the method of moments.

    Compares how far site means lie from the mean above them with how far they would lie
    by chance alone.  Returns between 1 and 10,000 pages.
    """
    away = (mean - prior_mean) ** 2
    chance = F.col("noise") / F.col("n")
    row = sites.filter("n > 1").agg(F.sum(F.col("n") * (away - chance)), F.sum("n"), F.sum("noise"), F.count("*")).first()
    if not row[3]:
        return 10.0
    between, within = max(row[0] / row[1], 0.0), row[2] / row[3]
    return float(np.clip(within / between if between > 0 else 1e4, 1.0, 1e4))


def judge_pages(pages: DataFrame, classifier: TextClassifier) -> DataFrame:
    """Combine text and site evidence for every page.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Returns ``page_id``, ``host``, ``section``,
    ``text_quality`` (the classifier's probability), ``host_quality`` and ``section_quality``
    (shrunken means) and ``quality``, all from 0 to 1, one row per input row.  Pages without a
    host in their address form one site with an empty name; a page without text has the
    classifier's verdict on an empty text.
    """
    folder = RunFolder(pages.sparkSession, "site-quality")
    address = F.regexp_replace(F.lower(F.coalesce(F.col("url").cast("string"), F.lit(""))), "^[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_replace(F.regexp_extract(address, "^([^/?#]*)", 1), "^www\\.|:[0-9]*$", "")
    section = F.regexp_extract(address, "^[^/?#]*/([^/?#]+)/", 1)

    def prepare():
        return lambda page: (classifier.probability(page_text(page)),)

    judged = folder.keep(annotate_texts(
        pages.select("page_id", host.alias("host"), section.alias("section"), F.col("html").alias("text")), prepare,
        [("text_quality", pa.float64())], ["page_id", "host", "section"]).select("document.*", "found.text_quality"), "pages")
    q = F.col("text_quality")
    sections = folder.keep(judged.groupBy("host", "section").agg(
        F.count("*").alias("n"), F.sum(q).alias("total"), F.sum(q * q).alias("squares")), "sections")
    hosts = sections.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    noise = F.greatest(F.lit(0.0), F.col("squares") / F.col("n") - (F.col("total") / F.col("n")) ** 2)
    everywhere = sections.agg(F.sum("total") / F.sum("n")).first()[0]
    overall = 0.5 if everywhere is None else float(everywhere)

    mean = F.col("total") / F.col("n")
    worth = _spread(hosts.withColumn("noise", noise), mean, F.lit(overall))
    hosts = folder.keep(hosts.select("host", ((F.col("total") + worth * overall) / (F.col("n") + worth)).alias("host_quality")), "host-quality")
    within = folder.keep(sections.withColumn("noise", noise).join(hosts, "host"), "sections-in-hosts")
    worth = _spread(within, mean, F.col("host_quality"))
    sites = folder.keep(within.select("host", "section", "host_quality", (
        (F.col("total") + worth * F.col("host_quality")) / (F.col("n") + worth)).alias("section_quality")), "section-quality")

    def odds(p):
        p = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
        return F.log(p / (1 - p))

    # The classifier's odds assume an average page; a site's own mean replaces that prior.
    logit = odds(F.col("text_quality")) + odds(F.col("section_quality")) - odds(F.lit(overall))
    return judged.join(sites, ["host", "section"]).select(
        "page_id", "host", "section", "text_quality", "host_quality", "section_quality", (1 / (1 + F.exp(-logit))).alias("quality"))
