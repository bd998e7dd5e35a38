"""Documents that contain benchmark questions, also with other names, numbers or units.

Texts become templates: numbers and units give way to typed placeholders. Whether a
capitalised word is a name can't be told at the start of a sentence, and small or
large letters throughout hide all names. So each five-word window is read in three
ways: with no word, with capitalised words inside a sentence, or with every
capitalised word taken for a name. Windows are joined by hash, in any reading.

A document holds a question if one place in it has most of the question's windows and
the words in the slots agree there: wherever the question says one thing, the document
says one (other) thing. A question of fewer words than a window must stand there word for word.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.columns import text_key, words
from lakeshore.llm.staging import staged

UNITS = ("mm|cm|m|km|inch|inches|foot|feet|yards|mile|miles|g|kg|mg|pounds|ounces|l|ml|liters|litres|gallons|"
         "seconds|minutes|hours|days|weeks|months|years|dollars|euros|pounds|cents|degrees|percent")
MAX_BROADCAST_WINDOWS = 200_000
# First characters of the words that each reading takes for slots.
READINGS = ("<", "<@", "<@^")


def marked_text(text: Column) -> Column:
    """Letters, digits and white space of a text in small letters; ``@`` stands before words capitalised inside a
    sentence, ``^`` before other capitalised words."""
    inside = F.regexp_replace(text, r"\p{Lu}(?<=[\p{L}\p{Nd},;] \p{Lu})(?=\p{L})", "\u0001$0")
    plain = F.translate(F.regexp_replace(inside, r"[^\p{L}\p{Nd}\s\u0001]+", ""), "\u0001", "@")
    return F.lower(F.regexp_replace(plain, r"\p{Lu}(?<!\S\p{Lu})(?=\p{L})", "^$0"))


def template(marked: Column) -> Column:
    """The words of a marked text, with placeholders for numbers and units."""
    measured = F.regexp_replace(marked, rf"\p{{Nd}}+(\s?)[@^]?(?:{UNITS})(?!\S)", "<number>$1<unit>")
    return words(F.regexp_replace(measured, r"\p{Nd}+", "<number>"))


def template_windows(texts: DataFrame, size: int) -> DataFrame:
    """``texts`` (with a column ``marked``) by window of its template: ``position``, ``reading`` and ``window`` (a hash).

    Adds the words as ``template``, and as ``spoken`` without placeholders and marks.
    Without capitalised words all readings are the same, and only the first is given.
    """
    split = texts.withColumn("template", template(F.col("marked"))).withColumn(
        "spoken", words(F.translate("marked", "@^", "")))
    # One row for each window before hashing: functions over array elements would be far slower.
    last = F.size("template") - size
    starts = split.select("*", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("position"))
    found = [F.get("template", F.col("position") + k) for k in range(size)]

    def hashed(marks: str) -> Column:
        named = lambda word: reduce(or_, [word.startswith(mark) for mark in marks], F.lit(False))
        return F.xxhash64(*[F.when(named(word), F.lit("<name>")).otherwise(F.ltrim(word, F.lit("@^"))) for word in found])

    capitals = reduce(or_, [word.startswith(mark) for word in found for mark in "@^"])
    plain, *others = [hashed(marks[1:]) for marks in READINGS]
    return starts.select("*", F.posexplode(F.when(capitals, F.array(plain, *others)).otherwise(F.array(F.xxhash64(*found)))).alias(
        "reading", "window"))


def _benchmark_windows(items: DataFrame, size: int) -> DataFrame:
    """The items' windows that say something: more than half of their words are no slots.

    ``readings`` is the number of readings in which that holds at this position, and
    ``said`` has the words in the slots, and NULL for the others.
    """
    part = lambda name: F.slice(name, F.col("position") + 1, size)
    literal = lambda marks: F.size(F.filter(part("template"), lambda word: ~F.substring(word, 1, 1).isin(*marks)))
    readings = sum(((literal(marks) > size // 2).cast("int") for marks in READINGS), F.lit(0))
    said = F.zip_with(part("template"), part("spoken"), lambda word, spoken: F.when(
        F.substring(word, 1, 1).isin(*READINGS[-1]), spoken))
    return template_windows(items, size).select(
        "item_id", "window", F.col("position").alias("item_position"), readings.alias("readings"), said.alias("said"),
        "reading").where("reading < readings").drop("reading").distinct()


def _shares(found: DataFrame, items: DataFrame, by: list[str], min_share: float) -> DataFrame:
    """``by``, ``length`` and ``share`` of the groups of matches that have most of an item's windows."""
    seen = [F.size(F.collect_set(F.when(F.col("readings") > n, F.col("item_position")))).alias(f"seen_{n}") for n in range(3)]
    part = lambda n: F.try_divide(F.col(f"seen_{n}"), F.col(f"all_{n}"))
    # Where hardly a window is left once every capitalised word is a slot, the few say too little.
    share = F.greatest(part(0), part(1), F.when(2 * F.col("all_2") >= F.col("all_1"), part(2)))
    return found.groupBy(*by).agg(*seen).join(items, "item_id").select(*by, "length", share.alias("share")).where(
        F.col("share") >= min_share)


def _short_items_held(docs: DataFrame, benchmark: DataFrame, size: int) -> DataFrame:
    """``text_key`` and ``item_id`` where an item of fewer than ``size`` words stands in a text, whatever its capitals.

    Both tables have a column ``marked``. Texts are only read for the lengths that items have.
    """
    said = words(F.translate("marked", "@^", "")).alias("said")
    short = benchmark.select("item_id", said).where(F.size("said").between(1, size - 1)).select(
        "item_id", F.size("said").alias("n"), F.xxhash64("said").alias("window"))
    lengths = sorted(row["n"] for row in short.select("n").distinct().collect())
    last = F.size("said") - 1
    starts = docs.select("text_key", said).select("text_key", "said", F.explode(
        F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at"))
    windows = starts.select("text_key", F.explode(F.array(*[
        F.when(F.col("at") + n <= F.size("said"), F.xxhash64(F.slice("said", F.col("at") + 1, n))) for n in lengths or [1]
    ])).alias("window")) if lengths else docs.select("text_key", F.lit(0).cast("long").alias("window")).limit(0)
    return windows.join(short, "window").select("text_key", "item_id").distinct()


def contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
    size: int = 5, min_share: float = 0.8, min_agreement: float = 0.8,
) -> DataFrame:
    """``text_key``, ``item_id``, ``share`` and ``agreement`` of each text that holds a benchmark item.

    ``share`` is the part of the item's windows found in one place of the text;
    ``agreement`` the part of its slots filled alike throughout that place (1 if it has
    none). Windows made mostly of placeholders say nothing and don't count. NULL, empty
    and texts without words hold nothing, and neither do they hold items without words.
    Items of fewer than ``size`` words are found where they stand word for word.
    """
    marked = marked_text(F.col(text)).alias("marked")
    questions = benchmark.select(F.col(item_id).alias("item_id"), marked).distinct()
    asked = staged(_benchmark_windows(questions, size), "benchmark-windows")
    items = asked.select("item_id", "item_position", "readings").distinct().groupBy("item_id").agg(
        (F.max("item_position") + 1).alias("length"),
        *[F.count_if(F.col("readings") > n).alias(f"all_{n}") for n in range(3)])
    rows = template_windows(docs.select(text_key(F.col(text)).alias("text_key"), marked), size)
    place = ["text_key", "window", "position", F.slice("spoken", F.col("position") + 1, size).alias("says")]
    # Benchmarks are small; one that isn't is joined by shuffling, without the texts.
    if asked.count() <= MAX_BROADCAST_WINDOWS:
        met = rows.join(F.broadcast(asked), "window").select(*place, "item_id", "item_position", "readings", "said")
    else:
        met = rows.select(*place).join(asked, "window")
    found = staged(met.drop("window").distinct(), "template-matches")

    # One copy's windows keep their distance from the item's. A word more or less shifts the rest, so matches are
    # also taken together over an item's length (in two rows of stretches that overlap by half), and over the whole text.
    pair, group = ["text_key", "item_id"], ["text_key", "item_id", "place"]
    shift = F.col("position") - F.col("item_position")
    stretch = lambda kind, n: F.struct(F.lit(kind).alias("kind"), n.cast("long").alias("n"))
    places = F.array(stretch("copy", shift), stretch("near", F.floor(shift / F.col("length"))),
                     stretch("between", F.floor(shift / F.col("length") + 0.5)), stretch("text", F.lit(0)))
    placed = found.join(_shares(found, items, pair, min_share).drop("share"), pair).select(
        *found.columns, F.explode(places).alias("place"))
    shares = staged(_shares(placed, items, group, min_share).drop("length"), "template-shares")
    slots = placed.join(shares.select(*group), group, "left_semi").select(
        *group, F.explode(F.arrays_zip("said", "says")).alias("slot")).where("slot.said IS NOT NULL")
    agreement = slots.groupBy(*group, "slot.said", "slot.says").count().groupBy(*group, "said").agg(
        F.max("count").alias("most"), F.sum("count").alias("all")).groupBy(*group).agg(
        (F.sum("most") / F.sum("all")).alias("agreement"))
    held = shares.join(agreement, group, "left").withColumn("agreement", F.coalesce("agreement", F.lit(1.0))).where(
        F.col("agreement") >= min_agreement)
    short = _short_items_held(docs.select(text_key(F.col(text)).alias("text_key"), marked), questions, size)
    return held.groupBy(*pair).agg(F.max(F.struct("share", "agreement")).alias("best")).select(*pair, "best.*").unionByName(
        short.select(*pair, F.lit(1.0).alias("share"), F.lit(1.0).alias("agreement")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with their columns unchanged."""
    found = staged(contaminated_texts(docs, benchmark, text).select("text_key").distinct(), "contaminated")
    return docs.join(found, text_key(docs[text]) == found["text_key"], "left_anti")
