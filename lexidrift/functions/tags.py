"""Penn Treebank tags and the coarse classes the lexicon is keyed by."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Penn tags of each coarse class: a adjective, n noun, r adverb, v verb.
CLASS_TAGS = {
    "a": ["JJ", "JJR", "JJS"],
    "n": ["NN", "NNS", "NNP", "NNPS"],
    "r": ["RB", "RBR", "RBS"],
    "v": ["VB", "VBD", "VBG", "VBN", "VBP", "VBZ"],
}
# Tags whose words are replaced by their base form.
INFLECTED_TAGS = ["VBD", "VBG", "VBN", "VBP", "VBZ", "NNS", "NNPS"]
# Comparative and superlative tags, and the degree tags that fall back to a base form.
COMPARATIVE_TAGS = ["JJR", "RBR"]
SUPERLATIVE_TAGS = ["JJS", "RBS"]
DEGREE_TAGS = COMPARATIVE_TAGS + SUPERLATIVE_TAGS
PLURAL_NOUN_TAGS = ["NNS", "NNPS"]
DEFAULT_TAG = "NN"


def pos_class(tag: Column) -> Column:
    """Coarse class of a Penn tag: 'a', 'n', 'r', 'v' or 'other'."""
    expr = None
    for cls, tags in CLASS_TAGS.items():
        expr = (F.when(tag.isin(*tags), F.lit(cls)) if expr is None
                else expr.when(tag.isin(*tags), F.lit(cls)))
    return expr.otherwise(F.lit("other"))
