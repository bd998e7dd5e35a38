"""Lines that repeat an earlier one, exactly or but for one character.

Two lines are one edit apart when a character taken from one, or from both at the
same place, leaves equal texts. So each line enters a table under itself and under
every variant with one character deleted; variants are joined by hash. Each entry
looks up the earliest line that it meets, never all of them, and that line's edit
distance is then verified.

An edit touches one piece of a line and leaves all others as they are. So variants
are made only of a piece whose surroundings, to both sides, also stand in a different
line of about the same length. Lines that share neither half with such a line are
left out before. The work thus follows the number of near lines, and a long line
makes as many variants as a piece of it has characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.staging import staged


def _place(doc_id: Column, line: Column) -> Column:
    """Orders lines by document and position; documents without an id come last."""
    return F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), line.alias("line"))


def _half_keys(text: Column) -> Column:
    """Hashes of the first and second half, with the length of the shorter line of a pair.

    A line meets those of its own length and one character more as the shorter
    one, and those of one character less as the longer one.
    """
    length, keys = F.char_length(text), []
    for shorter in (length, length - 1):
        cut = F.floor(shorter / 2).cast("int")
        keys += [F.xxhash64(F.lit("first"), shorter, F.substring(text, F.lit(1), cut)),
                 F.xxhash64(F.lit("second"), shorter, F.right(text, shorter - cut))]
    return F.array(*keys)


def _pieces(text: Column) -> Column:
    """For each piece of a line: ``around``, a hash of the characters ``before`` and ``behind`` it, their numbers, and its ``inside``.

    The length of a pair's shorter line says where pieces begin and end, as above.
    Their number grows with the cube root of the length.
    """
    length = F.char_length(text)

    def cut(shorter: Column) -> Column:
        count = F.greatest(F.lit(1), F.ceil(F.cbrt(shorter))).cast("int")
        bound = lambda i: F.floor(i.cast("long") * shorter / count).cast("int")
        return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.struct(
            F.xxhash64(shorter, i, F.substring(text, F.lit(1), bound(i)), F.right(text, shorter - bound(i + 1))).alias("around"),
            bound(i).alias("before"), (shorter - bound(i + 1)).alias("behind"),
            F.substring(text, bound(i) + 1, length - bound(i) - shorter + bound(i + 1)).alias("inside")))

    return F.concat(cut(length), cut(length - 1))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 1) -> DataFrame:
    """Lines to remove: ``doc_id``, ``line`` (from 0), ``edits`` (0 or 1), and the earlier line that stays in view.

    ``first_doc_id`` and ``first_line`` name a line that comes earlier by document
    id and position and is at most one inserted, deleted or replaced character
    away. White space at a line's ends is ignored, and so are empty lines. Lines of
    fewer than ``min_chars`` characters, if such are wanted, repeat only equal ones. NULL texts have no lines. Rows with the same id
    count as one document, whose equal lines at one position are the same line.
    """
    lines = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("line", "text")).select(
        _place(F.col("doc_id"), F.col("line")).alias("place"), F.btrim("text", F.lit(" \t\r\x0b\f")).alias("text")
    ).where(F.col("text") != "")
    # Equal lines first: from here on, a text stands for all its places.
    hashed = lines.select("place", F.xxhash64("text").alias("hash"), "text")
    # A short line that occurs once repeats nothing, so its place isn't needed.
    first = staged(hashed.groupBy("hash").agg(
        F.min("place").alias("first"), F.count("*").alias("times"), F.max(F.char_length("text")).alias("length")
    ).where((F.col("times") > 1) | (F.col("length") >= min_chars)).drop("length"), "first-lines")
    halves = hashed.where(F.char_length("text") >= min_chars).select("hash", F.explode(_half_keys(F.col("text"))).alias("half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low < high")
    near = halves.join(shared, "half", "left_semi").select("hash").distinct()
    texts = staged(hashed.select("hash", "text").join(near, "hash", "left_semi").groupBy("hash").agg(
        F.first("text").alias("text")).join(first, "hash").select("hash", "text", "first"), "near-lines")

    pieces = staged(texts.select("hash", "first", F.inline(_pieces(F.col("text")))), "line-pieces")
    alike = pieces.groupBy("around").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low < high")
    # `at` is 0 for a piece itself, else the place of the deleted character.
    deleted = lambda at: F.concat(F.substring("inside", F.lit(1), at - 1), F.substring("inside", at + 1, F.char_length("inside")))
    entries = pieces.join(alike.select("around"), "around", "left_semi").select("hash", "first", "before", "behind", F.inline(F.transform(
        F.sequence(F.lit(0), F.char_length("inside")), lambda at: F.struct(at.alias("at"), F.xxhash64(
            "around", F.when(at == 0, F.col("inside")).otherwise(deleted(at))).alias("variant")))))
    entries = staged(entries, "line-variants")
    line = F.struct("first", "hash")
    replaced = entries.where("at > 0").groupBy("variant", "at").agg(F.min(line).alias("earliest"))
    whole = entries.where("at = 0").select("variant", line.alias("earliest"))
    longer = entries.where("at > 0").groupBy("variant").agg(F.min(line).alias("earliest"))
    met = (
        entries.join(replaced, ["variant", "at"])
        .unionByName(entries.where("at > 0").join(whole, "variant"))
        .unionByName(entries.where("at = 0").join(longer, "variant"))
        .where(F.col("earliest.first") < F.col("first"))
    )
    found = met.select("hash", F.col("earliest.hash").alias("other"), "before", "behind").distinct()
    other = texts.select(F.col("hash").alias("other"), F.col("text").alias("other_text"), F.col("first").alias("other_first"))
    front = lambda text: F.substring(text, F.lit(1), F.col("before"))
    end = lambda text: F.right(F.col(text), F.col("behind"))
    inside = lambda text: F.substring(text, F.col("before") + 1, F.char_length(text) - F.col("before") - F.col("behind"))
    verified = found.join(texts, "hash").join(other, "other").where(
        (front("text") == front("other_text")) & (end("text") == end("other_text"))
        & (F.levenshtein(inside("text"), inside("other_text"), 1) == 1)).groupBy("hash").agg(F.min("other_first").alias("close"))
    marked = hashed.select("place", "hash").join(first.select("hash", "first"), "hash").join(verified, "hash", "left")
    kept = F.least("first", "close")
    return marked.where(kept < F.col("place")).select(
        "place.doc_id", "place.line", (F.coalesce(F.col("close") < F.col("first"), F.lit(False))).cast("int").alias("edits"),
        kept["doc_id"].alias("first_doc_id"), kept["line"].alias("first_line"))
