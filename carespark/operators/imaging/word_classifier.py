"""Classify burned-in words as PII, using an analyzer's findings as training labels.

The model is a count table with hierarchical smoothing. A word's score is its own flag rate, smoothed
towards the rate for its shape (``AA999999``), which is smoothed towards the rate for its outline (``A9``),
which in turn is smoothed towards the global rate. Shapes are counted over distinct words, because an
unseen word behaves like the rare words of its shape, not the common ones.
All sums use exact arithmetic, so scores are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.operators.imaging.burned_in import BOX_COLUMNS, BOX_KEY
from carespark.operators.joins import lookup_join
from carespark.session import write_through

# Pseudo-count given to the parent level's estimate when smoothing.
_PRIOR_WEIGHT = 1


def _backoff_keys(word: Column) -> dict[str, Column]:
    """Return the word's lookup key for each backoff level, from coarsest to finest."""
    shape = F.regexp_replace(
        F.regexp_replace(F.regexp_replace(word, r"\p{Lu}", "A"), r"\p{Ll}", "a"),
        r"\d",
        "9",
    )
    return {
        "all": F.lit(""),
        "outline": F.regexp_replace(shape, r"(.)\1+", "$1"),
        "shape": shape,
        "word": word,
    }


def _explode_features(word: Column) -> Column:
    features = [
        F.struct(F.lit(level).alias("level"), key.alias("feature"))
        for level, key in _backoff_keys(word).items()
    ]
    return F.inline(F.array(*features))


def labelled_examples(tokens: DataFrame, findings: DataFrame) -> DataFrame:
    """Return distinct non-blank words and their boxes, with ``actual`` set to whether the box was flagged as PII."""
    words = (
        tokens.filter("trim(label) != ''")
        .select("path", "label", *BOX_COLUMNS)
        .distinct()
    )
    pii_boxes = findings.filter("is_pii").select(*BOX_KEY, "is_pii").distinct()
    return lookup_join(words, pii_boxes, BOX_KEY, "left").selectExpr(
        *words.columns, "is_pii IS TRUE AS actual"
    )


def train(examples: DataFrame) -> DataFrame:
    """Build the model: a table of ``seen`` and ``flagged`` counts per ``level`` and ``feature``."""
    word_counts = examples.groupBy(F.trim("label").alias("word")).agg(
        F.count("*").alias("n"), F.count_if("actual").alias("k")
    )
    return (
        word_counts.select("n", "k", _explode_features(F.col("word")))
        .groupBy("level", "feature")
        .agg(
            F.expr("sum(if(level = 'word', n, 1)) AS seen"),
            F.expr(
                "double(sum(cast(if(level = 'word', k, k / n) AS decimal(28, 9)))) AS flagged"
            ),
        )
    )


def _smoothed_score() -> Column:
    """Build an aggregate over a word's rows (one per level) that smooths each level's rate towards its parent's."""
    score = F.lit(0.0)
    for level in _backoff_keys(F.col("word")):
        flagged, seen = (
            F.zeroifnull(F.max(F.when(F.col("level") == level, F.col(c))))
            for c in ("flagged", "seen")
        )
        weight = 0 if level == "all" else _PRIOR_WEIGHT
        score = (flagged + weight * score) / F.greatest(seen + weight, F.lit(1))
    return score


def predict(model: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``predicted`` flag to each token. Each distinct word is scored once."""
    tokens = tokens.withColumn("word", F.expr("coalesce(trim(label), '')"))
    features = (
        tokens.select("word")
        .distinct()
        .select("word", _explode_features(F.col("word")))
    )
    counts = lookup_join(features, model, ["level", "feature"], "left")
    scores = write_through(counts.groupBy("word").agg(_smoothed_score().alias("score")))
    return (
        lookup_join(tokens, scores, ["word"])
        .drop("word")
        .withColumn("predicted", F.col("score") >= 0.5)
    )
