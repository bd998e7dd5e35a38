"""Spelling variants: rare words led back to the frequent word that they are one edit from.

One edit touches only one half of a word, so two near words share their first or
their last half. Words that share such a half (and have about the same length) meet
in one task. There an FM-index matches that half exactly and extends across the
other one with one error (see ``fm_index``). Tasks for last halves hold the words as
they are, tasks for first halves hold them reversed: together they are the two
directions of a bidirectional index, spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.fm_index import DELIMITER, Vocabulary
from lakeshore.llm.staging import staged

INDEX_CHARACTERS = 1 << 19  # of one index; a larger group still gets a single one
PAIRS = "word string, near string, near_n long"


def text_runs(docs: DataFrame, text: str, letters: str, min_length: int) -> DataFrame:
    """Adds ``run``: a row for each longest run of ``letters`` (a character class) of ``min_length`` or more.

    A to Z are made small, other capitals stay. NULL and texts without a run give no row.
    """
    small = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.withColumn("run", F.explode(F.regexp_extract_all(small, F.lit(f"({letters}{{{min_length},}})"))))


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near words; rows come sorted by ``reversed`` and ``key``."""
    def search(group: dict[str, tuple[int, int]], turned: bool) -> pa.RecordBatch:
        words = sorted(group)
        exact = np.array([group[word][1] for word in words])
        queries, found = Vocabulary(words).one_edit_apart(np.arange(len(words)), exact)
        shown = pa.array([word[::-1] for word in words] if turned else words, pa.string())
        counts = pa.array([group[word][0] for word in words], pa.int64())
        return pa.RecordBatch.from_arrays(
            [shown.take(pa.array(queries)), shown.take(pa.array(found)), counts.take(pa.array(found))],
            ["word", "near", "near_n"])

    group, size, last = {}, 0, None
    for batch in batches:
        for turned, key, word, n, exact in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if last is not None and (last[0] != turned or size >= INDEX_CHARACTERS and last[1] != key):
                yield search(group, last[0])
                group, size = {}, 0
            if word not in group:
                size += len(word) + 1
            group[word] = (n, min(exact, group.get(word, (n, exact))[1]))
            last = turned, key
    if group:
        yield search(group, last[0])


def near_words(vocabulary: DataFrame, min_length: int) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for words of ``vocabulary`` (``word``, ``n``) one edit apart; pairs may repeat.

    The shorter word's length decides how long a half is, so each word takes part
    once with its own length and once with the one below.
    """
    places = F.explode(F.array(*[
        F.struct((F.char_length("word") - less).alias("shorter"), F.lit(turned).alias("reversed"))
        for less in (0, 1) for turned in (False, True)])).alias("place")
    half = F.floor(F.col("place.shorter") / 2).cast("int")
    turned = F.when(F.col("place.reversed"), F.reverse("word")).otherwise(F.col("word")).alias("word")
    dealt = vocabulary.select("word", "n", places).where(F.col("place.shorter") >= min_length).select(
        F.col("place.reversed").alias("reversed"), F.col("place.shorter").alias("shorter"), turned, "n", half.alias("exact"))
    keyed = dealt.select(
        "reversed", F.xxhash64("reversed", "shorter", F.right("word", F.col("exact"))).alias("key"), "word", "n", "exact")
    return keyed.repartition("key").sortWithinPartitions("reversed", "key").mapInArrow(_near_pairs, PAIRS)


def _last_forms(forms: DataFrame, steps: int) -> DataFrame:
    """``word`` and ``root``, where at most ``steps`` forms lead from one to the other."""
    roots = forms.select("word", F.col("form").alias("root"))
    covered = 1
    while covered < steps:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = staged(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), "word-roots")
        covered *= 2
    return roots


def spelling_variants(words: DataFrame, word: str = "word", min_length: int = 7, min_count: int = 2,
                      ratio: int = 10) -> DataFrame:
    """One row per different word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has a row for every occurrence. Words of fewer than ``min_length``
    characters or ``min_count`` occurrences (``n``) are left out, as are NULL and
    words that hold a NUL character. Near words differ by one inserted, deleted or
    replaced character; ``n_near`` counts them. A word's ``form`` is its most frequent
    near word (ties: the first in code-point order) if that occurs at least ``ratio``
    times as often, else NULL. ``root`` is where following forms ends, the word itself
    if it has none. An empty table gives no rows; other columns are not read.
    """
    if min_length < 2 or ratio < 2:
        raise ValueError("min_length and ratio must be at least 2")
    counted = words.select(F.col(word).alias("word")).where(
        (F.char_length("word") >= min_length) & ~F.contains("word", F.lit(DELIMITER)))
    vocabulary = staged(counted.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "vocabulary")
    # A word has few near words: one for each place and letter at most.
    near = near_words(vocabulary, min_length).groupBy("word").agg(
        F.collect_set(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("near"))
    best = F.array_min("near")
    frequent = -best["rank"] >= ratio * F.col("n")
    found = staged(vocabulary.join(near, "word", "left").select(
        "word", F.when(frequent, best["form"]).alias("form"), "n",
        F.coalesce(F.size("near"), F.lit(0)).cast("long").alias("n_near"), F.when(frequent, -best["rank"]).alias("form_n"),
    ), "near-words")
    most, steps, n = vocabulary.agg(F.max("n")).first()[0] or 0, 0, min_count
    while n * ratio <= most:  # each form is so many times more frequent than the last
        n, steps = n * ratio, steps + 1
    roots = _last_forms(found.where("form is not null"), steps)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
