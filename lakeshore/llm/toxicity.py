"""Toxicity scores from character n-grams.

Words are known by their character n-grams only, so a misspelt insult shares most
of its vectors with the proper spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeshore.llm.subwords import Features, Model, labelled_sample, train

FEATURES = Features(grams=(3, 4, 5), words=False, lower=True)


def train_toxicity(docs: DataFrame, labels: DataFrame, limit: int = 6000) -> Model:
    """A model of ``labels.toxic``, learned from at most ``limit`` labelled documents."""
    return train(*labelled_sample(docs, labels, "toxic", limit), FEATURES)
