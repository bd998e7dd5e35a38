"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits. Two fingerprints that differ in few bits differ in
at most two within one of a few segments. So each fingerprint is entered in a
table under every value within one bit of each of its segments; two that are
close meet there, and their whole distance is verified in the join. Fingerprints
are joined once however many documents share them.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.columns import text_key
from lakeshore.llm.components import connected_components
from lakeshore.llm.staging import staged

BITS = 64
TEXTS_AT_ONCE = 500


def fingerprints(texts: list[str | None], shingle_words: int) -> np.ndarray:
    """SimHash of each text as uint64: a bit is set when more than half of the shingle hashes have it.

    Words are split at ASCII white space and A-Z lower-cased. A text of fewer
    words is one shingle; one without words, or NULL, has fingerprint zero.
    """
    hashes, sizes = [], []
    for text in texts:
        words = (text or "").encode().lower().split()
        joined = b" ".join(words)
        ends = np.cumsum([len(word) + 1 for word in words], dtype=np.int64) - 1
        last = ends[shingle_words - 1 :].tolist() or [len(joined)][: len(words)]
        first = [0, *(ends[: max(0, len(last) - 1)] + 1).tolist()][: len(last)]
        hashes += [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(first, last, strict=True)]
        sizes.append(len(last))
    sizes, hashes = np.array(sizes, np.int64), np.array(hashes, np.uint64)
    result = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return result
    # Eight bits of each hash are counted at once, one in each byte, over 255 hashes at most.
    begin = np.cumsum(sizes)[full] - sizes[full]
    parts = -(-sizes[full] // 255)
    first_part = np.cumsum(parts) - parts
    starts = np.repeat(begin - 255 * first_part, parts) + 255 * np.arange(parts.sum())
    for bit in range(8):
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), starts)
        counts = np.add.reduceat(ones.view(np.uint8).reshape(-1, 8).astype(np.int64), first_part)
        for byte in range(8):
            result[full] |= (2 * counts[:, byte] > sizes[full]).astype(np.uint64) << np.uint64(8 * byte + bit)
    return result


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash fingerprint of a text column, its 64 bits as a long."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        parts = [fingerprints(texts.iloc[i : i + TEXTS_AT_ONCE].tolist(), shingle_words)
                 for i in range(0, len(texts), TEXTS_AT_ONCE)]
        return pd.Series(np.concatenate(parts or [np.zeros(0, np.uint64)]).view(np.int64))

    return simhash(text)


def close_fingerprints(prints: DataFrame, column: str, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints that differ in at most ``max_bits`` bits, each pair once."""
    count = max_bits // 3 + 1  # then two close fingerprints differ in two bits at most within some segment
    edges = [BITS * i // count for i in range(count + 1)]
    signed = lambda bits: int(np.uint64(bits).astype(np.int64))
    masks = [signed((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:], strict=False)]
    entries = F.array(*[
        F.struct(F.lit(i).alias("segment"), F.lit(bit).alias("bit"), F.lit(masks[i]).alias("mask"),
                 F.lit(signed(1 << bit) if bit >= 0 else 0).alias("flip"))
        for i in range(count) for bit in (-1, *range(edges[i], edges[i + 1]))
    ])
    table = prints.select(F.col(column).alias("print")).distinct().select("print", F.explode(entries).alias("e"))
    table = table.select("print", "e.segment", "e.bit",
                         F.col("print").bitwiseAND(F.col("e.mask")).bitwiseXOR(F.col("e.flip")).alias("key"))
    # The table is many times larger than what it is made from, which is all that Spark
    # knows of its size: without the hint it might be broadcast.
    a, b = table.alias("a"), table.hint("merge").alias("b")
    differing = F.col("a.print").bitwiseXOR(F.col("b.print"))
    # Each pair meets several times: of those, one is taken.
    once = ((F.col("b.bit") < F.col("a.bit")) | (F.col("a.bit") + F.col("b.bit") == -2)) & reduce(
        lambda x, y: x & y,
        [(F.col("a.segment") <= i) | (F.bit_count(differing.bitwiseAND(F.lit(masks[i]))) > 2) for i in range(count)])
    return a.join(b, (F.col("a.segment") == F.col("b.segment")) & (F.col("a.key") == F.col("b.key"))
                  & (F.col("a.print") < F.col("b.print")) & (F.bit_count(differing) <= max_bits) & once
                  ).select(F.col("a.print").alias("a"), F.col("b.print").alias("b"))


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """The rows' ids, text keys and fingerprints, with ``root`` (a fingerprint) and ``component_id`` of their group."""
    prints = staged(docs.select(
        F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_key"),
        fingerprint(F.col(text), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_fingerprints(prints, "fingerprint", max_bits), "a", "b")
    rooted = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    roots = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(roots, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4,
) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id that links lead to. Texts without
    words have fingerprint zero and are linked like any other. Rows whose id is
    NULL are grouped too; a group of only such rows has a NULL ``component_id``.
    """
    return _grouped(docs, doc_id, text, shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def one_per_group(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4,
) -> DataFrame:
    """One row of each near-duplicate group, that with the smallest id, with its columns unchanged.

    Rows without an id stay only if no other row of their group has one. Of rows
    that repeat both id and text, one stays.
    """
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    stay = _grouped(docs, doc_id, text, shingle_words, max_bits).groupBy("root").agg(F.min(order).alias("stay"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_key"), F.struct("*").alias("row"))
    stay = stay.select(F.col("stay.doc_id").alias("stay_id"), F.col("stay.text_key").alias("stay_key"))
    return rows.join(stay, F.col("doc_id").eqNullSafe(F.col("stay_id")) & (F.col("text_key") == F.col("stay_key")), "left_semi"
                     ).groupBy("doc_id", "text_key").agg(F.first("row").alias("row")).select("row.*")
