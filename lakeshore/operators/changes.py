"""Upserts: folding requested inserts, updates and deletes into a keyed table.

Per key, changes apply in order: an insert on an absent key adds a row and on
a present key acts as an update; an update sets each given (non-NULL) value
of a present key and does nothing on an absent one; a delete removes the key.
That fold is computed without gathering a key's changes in one place:

1. the last delete of each key (a grouped max);
2. over the changes after it, the first insert and, per column, the last
   non-NULL value with its position (one more grouped aggregate);
3. if the key survives from the table (no delete), its new values are the
   last given values over the stored ones; otherwise it exists only if an
   insert followed, with the values given from that insert on.

Both aggregates combine partially before their shuffle, so a key with a
very large share of the changes is no hot spot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarize_changes(
    changes: DataFrame,
    key: str,
    action: str,
    order: Sequence[str],
    values: Sequence[str],
    dedupe_on: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: ``_deleted`` (a delete occurred), ``_created`` (an insert
    after the last delete), and for each value column ``v``: ``v__value``, the
    last non-NULL value after the last delete, and ``v__from_insert``, whether
    it was given at or after that first insert."""
    if dedupe_on:
        changes = changes.dropDuplicates(list(dedupe_on))
    ordered = changes.withColumn("_ord", F.struct(*order))
    last_delete = ordered.groupBy(key).agg(F.max(F.when(F.col(action) == "delete", F.col("_ord"))).alias("_ld"))
    tagged = ordered.join(last_delete, key).withColumn(
        "_after", F.col("_ld").isNull() | (F.col("_ord") > F.col("_ld"))
    )
    after = F.col("_after")
    aggs = [
        F.max(F.col("_ld").isNotNull()).alias("_deleted"),
        F.min(F.when(after & (F.col(action) == "insert"), F.col("_ord"))).alias("_first_insert"),
    ]
    for v in values:
        given = after & F.col(v).isNotNull()
        aggs.append(F.max_by(F.col(v), F.when(given, F.col("_ord"))).alias(f"{v}__value"))
        aggs.append(F.max(F.when(given, F.col("_ord"))).alias(f"{v}__ord"))
    summary = tagged.groupBy(key).agg(*aggs)
    out = [F.col(key), F.col("_deleted"), F.col("_first_insert").isNotNull().alias("_created")]
    for v in values:
        out.append(F.col(f"{v}__value"))
        out.append((F.col(f"{v}__ord") >= F.col("_first_insert")).alias(f"{v}__from_insert"))
    return summary.select(*out)


def apply_summary(
    current: DataFrame,
    summary: DataFrame,
    key: str,
    change_key: str,
    updated: Mapping[str, Column],
    created: Mapping[str, Column],
) -> DataFrame:
    """The stored rows with the per-key change summary applied.

    ``updated`` gives each output column for a row that survives from the
    table, ``created`` for a row made by an insert; both may use the stored
    columns and the summary's ``v__value`` / ``v__from_insert`` columns.

    The summary has one row per changed key, usually far fewer than the
    table, and always sits on the build side of the joins: rows without
    changes come from an anti join, changed rows from an inner join, and new
    keys from the summary minus the changed keys already stored. Adaptive
    execution broadcasts the summary when its measured size allows, so the
    table itself is not shuffled; otherwise the joins shuffle as usual.
    """
    keys = summary.select(F.col(change_key).alias(key))
    unchanged = current.join(keys, key, "left_anti").select(*current.columns)
    survives = F.col("_deleted").isNull() | ~F.col("_deleted")
    changed = current.join(summary, current[key] == summary[change_key], "inner").where(survives)
    changed = changed.select(*[updated.get(c, F.col(c)).alias(c) for c in current.columns])
    # A stored key that was deleted and inserted again is new.
    surviving = current.select(key).join(summary.where(survives).select(F.col(change_key).alias(key)), key, "left_semi")
    new = summary.join(surviving, summary[change_key] == surviving[key], "left_anti").where(
        F.coalesce(F.col("_created"), F.lit(False)))
    new = new.select(*[created[c].alias(c) for c in current.columns])
    return unchanged.unionByName(changed).unionByName(new).select(*current.columns)
