"""Quality rules for running text, as column expressions only.

Two base rules reject what is too short or repeats itself. The others compare a
document with ordinary prose: its characters by class, and its words by how often
the commonest words of a language occur. Both are histograms, compared with each
language's reference by the Jensen-Shannon distance (0 equal, 1 disjoint); the
nearest language counts. Short texts have ragged histograms, so each comparison
applies from a minimum length only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.columns import WORD, with_results, words

SYMBOLS = r"[#*$%&|<>]"
# Characters that are none of these are small letters, or letters without case.
CHARACTER_CLASSES = {"capital": r"\p{Lu}", "digit": r"\p{Nd}", "mark": r"[.,;:!?'\"()/-]", "symbol": SYMBOLS}

# Shares of characters in prose: small letters take what the others leave.
CHARACTER_REFERENCES = {
    "en": {"capital": 0.03, "digit": 0.005, "mark": 0.03, "symbol": 0.0005, "space": 0.17},
    "de": {"capital": 0.05, "digit": 0.005, "mark": 0.03, "symbol": 0.0005, "space": 0.14},
    "fr": {"capital": 0.03, "digit": 0.005, "mark": 0.035, "symbol": 0.0005, "space": 0.165},
    "es": {"capital": 0.03, "digit": 0.005, "mark": 0.03, "symbol": 0.0005, "space": 0.165},
}
# Shares of words in prose, in percent, of each language's commonest words.
WORD_REFERENCES = {
    "en": {"the": 6, "of": 3, "and": 2.8, "to": 2.6, "a": 2.2, "in": 2, "is": 1, "that": 1, "it": 0.9, "was": 0.9,
           "for": 0.9, "on": 0.7, "with": 0.7, "as": 0.7, "be": 0.6, "by": 0.5, "at": 0.5, "are": 0.5, "this": 0.5},
    "de": {"der": 3.4, "die": 3.4, "und": 2.8, "in": 1.8, "den": 1.2, "von": 1.1, "zu": 1.1, "das": 1.1, "mit": 0.9,
           "sich": 0.8, "des": 0.8, "auf": 0.8, "für": 0.8, "ist": 0.8, "im": 0.8, "dem": 0.8, "nicht": 0.7, "ein": 0.7},
    "fr": {"de": 5, "la": 3, "le": 2.3, "et": 2.1, "les": 1.9, "des": 1.8, "en": 1.4, "un": 1.2, "du": 1.2, "une": 1,
           "que": 1, "est": 0.9, "pour": 0.8, "qui": 0.8, "dans": 0.8, "par": 0.6, "au": 0.6, "sur": 0.6},
    "es": {"de": 6, "la": 3.7, "que": 3, "el": 2.8, "en": 2.6, "y": 2.5, "a": 2, "los": 1.6, "se": 1.2, "del": 1.2,
           "las": 1, "un": 1, "por": 1, "con": 0.9, "no": 0.9, "una": 0.8, "su": 0.7, "para": 0.7, "es": 0.7},
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def _words_in_repeats(found: Column) -> Column:
    """Number of words that stand in a three-word sequence that occurs twice or more."""
    shift = lambda direction, value, bits: F.call_function(f"shift{direction}", value, bits)

    def covered(sequences: Column, bits: Column) -> Column:
        # Sorted with their positions in the low bits, equal sequences are neighbours.
        coded = F.sort_array(F.transform(sequences, lambda hashed, i: shift("left", hashed, bits) + i))
        same = lambda a, b: F.coalesce(shift("right", a, bits) == shift("right", b, bits), F.lit(False))
        found = _let(coded, lambda codes: F.filter(
            codes, lambda code, i: same(code, F.get(codes, i + 1)) | same(code, F.get(codes, i - 1))))
        starts = F.sort_array(F.transform(found, lambda code: code - shift("left", shift("right", code, bits), bits)))
        return _let(starts, lambda starts: F.aggregate(
            F.transform(starts, lambda start, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - start, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, new: total + new))

    def repeated(sequences: Column) -> Column:
        # Most texts repeat nothing and are done after one look.
        none = F.size(F.array_distinct(sequences)) == F.size(sequences)
        return F.when(none, F.lit(0).cast("long")).otherwise(
            _let(F.length(F.bin(F.size(sequences))), lambda bits: covered(sequences, bits)))

    hashes = F.transform(found, lambda word: F.xxhash64(word))
    sequences = _let(hashes, lambda hashes: F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda first, i: F.xxhash64(first, F.get(hashes, i + 1), F.get(hashes, i + 2))))
    return _let(sequences, repeated)


def _divergence(p: Column, q: Column | float) -> Column:
    """What one bin with shares ``p`` and ``q`` adds to the Jensen-Shannon divergence, in bits."""
    q = q if isinstance(q, Column) else F.lit(float(q))
    part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return (part(p) + part(q)) / 2


def character_distance(shares: Mapping[str, Column], reference: Mapping[str, float]) -> Column:
    """Jensen-Shannon distance of character-class shares from a language's reference."""
    rest = F.greatest(F.lit(0.0), 1 - reduce(lambda a, b: a + b, shares.values()))
    total = reduce(lambda a, b: a + b, [_divergence(shares[name], reference[name]) for name in reference],
                   _divergence(rest, 1 - sum(reference.values())))
    return F.sqrt(F.greatest(total, F.lit(0.0)))


def word_distance(text_words: Column, references: Mapping[str, Mapping[str, float]]) -> Column:
    """Jensen-Shannon distance of the common words' shares from the nearest language's reference."""
    known = sorted({word for reference in references.values() for word in reference})
    listed = F.array(*map(F.lit, known))
    tables = {name: F.array(*[F.lit(reference.get(word, 0) / 100) for word in known])
              for name, reference in references.items()}

    def nearest(found: Column) -> Column:
        share = lambda word: F.struct(
            F.array_position(listed, word).cast("int").alias("at"),
            (F.size(F.filter(found, lambda other: other == word)) / F.size(text_words)).alias("share"))

        def distance(shares: Column, table: Column, common: float) -> Column:
            # Words of the reference that the text lacks add half their share each.
            of_found = F.aggregate(shares, F.lit(common / 2), lambda total, x: total + _divergence(
                x["share"], F.get(table, x["at"] - 1)) - F.get(table, x["at"] - 1) / 2)
            return of_found + _divergence(1 - F.size(found) / F.size(text_words), 1 - common)

        return _let(F.transform(F.array_distinct(found), share), lambda shares: F.least(*[
            distance(shares, tables[name], sum(reference.values()) / 100) for name, reference in references.items()]))

    return F.sqrt(F.greatest(_let(F.filter(text_words, lambda word: word.isin(known)), nearest), F.lit(0.0)))


def _judged(
    docs: DataFrame, text: str, min_words: int = 50, max_repeated_percent: int = 50,
    max_character_distance: float = 0.2, max_word_distance: float = 0.45, compared_from_words: int = 50,
    max_long_word_distance: float = 0.35, long_from_words: int = 80,
) -> DataFrame:
    """Each row as a struct ``row``, and what the rules found as a struct ``found``."""
    def measured(found: Column) -> Column:
        chars, n_words = F.greatest(F.char_length("text"), F.lit(1)), F.size(found)
        word_chars = F.char_length(F.array_join(found, ""))
        lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
        return F.struct(
            n_words.cast("long").alias("n_words"), word_chars.cast("long").alias("word_chars"),
            _let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _words_in_repeats(found).alias("n_repeat_words"),
            ((chars - word_chars) / chars).alias("space"), chars.alias("chars"),
            *[F.regexp_count("text", F.lit(pattern)).cast("long").alias(name) for name, pattern in CHARACTER_CLASSES.items()],
            F.when(n_words >= compared_from_words, word_distance(found, WORD_REFERENCES)).alias("word_distance"))

    def compared(counts: Column) -> Column:
        shares = {name: counts[name] / counts["chars"] for name in CHARACTER_CLASSES} | {"space": counts["space"]}
        distances = [character_distance(shares, reference) for reference in CHARACTER_REFERENCES.values()]
        return F.struct(counts.alias("counts"), F.when(
            counts["n_words"] >= compared_from_words, F.least(*distances)).alias("character_distance"))

    def judged(measures: Column) -> Column:
        counts, characters = measures["counts"], measures["character_distance"]
        failed = (counts["n_words"] < min_words) | (
            100 * counts["n_repeat_words"] > max_repeated_percent * counts["n_words"])
        # Text without any common word is 0.36 from German, more from the others.
        max_words = F.when(counts["n_words"] >= long_from_words, F.least(
            F.lit(max_word_distance), F.lit(max_long_word_distance))).otherwise(max_word_distance)
        near = F.coalesce(characters <= max_character_distance, F.lit(True)) & F.coalesce(
            counts["word_distance"] <= max_words, F.lit(True))
        return F.struct(counts.alias("counts"), characters.alias("character_distance"), failed.alias("base_failed"),
                        (~failed & near).alias("kept"))

    # One expression makes the whole verdict, so that a filter on it does not repeat the work.
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = _let(words(F.col("text")), lambda found: _let(_let(measured(found), compared), judged))
    return rows.select("row", found.alias("found"))


def apply_quality_rules(docs: DataFrame, text: str = "text", **limits: float) -> DataFrame:
    """Adds the counts, distances and verdict (``kept``) of the quality rules to every row.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier one) and ``n_repeat_words`` are counts; ``base_failed``
    tells whether the text has fewer than ``min_words`` words (50) or more than
    ``max_repeated_percent`` (50) of them in repeated three-word sequences. A text
    of at least ``compared_from_words`` (50) also has to be within
    ``max_character_distance`` (0.2) and ``max_word_distance`` (0.45), and from
    ``long_from_words`` (80) on within ``max_long_word_distance`` (0.35), which text
    without common words exceeds, prose in a language without a reference included;
    short clean texts may lack them by chance. NULL and empty texts have no words and
    fail. Columns of ``docs`` named like the new ones are replaced.
    """
    rows = _judged(docs, text, **limits)
    counts = {name: F.col(f"found.counts.{name}") for name in ("n_words", "word_chars")}
    return with_results(
        rows, "row", **counts, n_symbols=F.col("found.counts.symbol"), n_dup_lines=F.col("found.counts.n_dup_lines"),
        n_repeat_words=F.col("found.counts.n_repeat_words"), base_failed=F.col("found.base_failed"),
        kept=F.col("found.kept"), character_distance=F.col("found.character_distance"),
        word_distance=F.col("found.counts.word_distance"))


def passing_documents(docs: DataFrame, text: str = "text", **limits: float) -> DataFrame:
    """The rows that the quality rules keep, with their columns unchanged."""
    return _judged(docs, text, **limits).where("found.kept").select("row.*")
