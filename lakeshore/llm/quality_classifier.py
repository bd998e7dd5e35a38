"""Quality scores from learned word and character n-gram vectors.

Capitals and marks count here: shouting, tables and stray symbols are what sets
poor text apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeshore.llm.subwords import Features, Model, labelled_sample, train

FEATURES = Features(grams=(3, 4), words=True, lower=False)


def train_quality(docs: DataFrame, labels: DataFrame, limit: int = 6000) -> Model:
    """A model of ``labels.quality``, learned from at most ``limit`` labelled documents."""
    return train(*labelled_sample(docs, labels, "quality", limit), FEATURES)
