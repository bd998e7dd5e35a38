"""Property tests on random small inputs: sliding windows against brute force and
the quoted CSV round trip."""

from __future__ import annotations

import datetime as dt
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from lakeshore.streaming import scores

BASE = dt.datetime(2026, 3, 2, 0, 0, 0)

events_strategy = st.lists(
    st.tuples(st.sampled_from([1, 2, None]), st.integers(0, 80_000), st.one_of(st.none(), st.integers(0, 10))),
    min_size=1,
    max_size=40,
)


def _brute_sliding(rows):
    out = {}
    for ep in {r[0] for r in rows}:
        times = [BASE + dt.timedelta(milliseconds=t) for e, t, _ in rows if e == ep]
        ends = set(times) | {t + dt.timedelta(seconds=20) for t in times}
        for end in ends:
            inside = [s for e, t, s in rows
                      if e == ep and end - dt.timedelta(seconds=20) < BASE + dt.timedelta(milliseconds=t) <= end]
            scored = [s for s in inside if s is not None]
            avg = sum(scored) / len(scored) if scored else None
            if len(inside) > 3 and avg is not None and avg > 3:
                out[(ep, end)] = (len(inside), round(avg, 9))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events_strategy)
def test_sliding_matches_brute_force(spark, rows):
    ev = spark.createDataFrame(
        [(i, e, 1, s, None, BASE + dt.timedelta(milliseconds=t), 0, i, None) for i, (e, t, s) in enumerate(rows)],
        scores.SCORE_EVENT_DDL,
    )
    # Split into two batches to exercise the fold over partials.
    parts = scores.sliding_partials(ev.where("event_id % 2 = 0"), "enqueued_time").unionByName(
        scores.sliding_partials(ev.where("event_id % 2 = 1"), "enqueued_time"))
    got = {(r[0], r[1]): (r[2], round(r[3], 9)) for r in scores.combine_sliding_partials(parts, 20, block_seconds=7).collect()}
    assert got == _brute_sliding(rows)


text_strategy = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",),
                                                                   blacklist_characters="\x00"), max_size=12))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(appends=st.lists(st.tuples(st.integers(0, 30), st.integers(1, 4), st.booleans()), min_size=1, max_size=4))
def test_identity_keys_never_repeat(spark, tmp_path_factory, appends):
    from pyspark.sql import functions as F

    from lakeshore.operators import identity, tables

    root = tmp_path_factory.mktemp("identity")
    table = f"identity_prop_{uuid.uuid4().hex[:8]}"
    identity.create_identity_table(spark, table, "ID", "INT", "v STRING", location=str(root / "t"))
    issued = set()
    for i, (n, parts, delete_top) in enumerate(appends):
        rows = spark.range(n).select(F.col("id").cast("string").alias("v")).repartition(parts)
        identity.insert_with_identity(spark, table, rows, ["v"], str(root / f"s{i}"))
        ids = [r[0] for r in spark.table(table).select("ID").collect()]
        assert len(ids) == len(set(ids))
        new = set(ids) - issued
        assert not issued or not new or min(new) > max(issued)
        issued |= set(ids)
        if delete_top and ids:
            tables.delete_where(spark, table, F.col("ID") == F.lit(max(ids)))
    spark.sql(f"DROP TABLE {table}")


def test_blocked_numbering_equals_a_plain_window_with_a_hot_key(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from lakeshore.operators.dedup import number_versions
    from lakeshore.operators.ordering import blocked_running_sums

    # Made-up rows for the test: key 'hot' holds a third of them, spread over many days; NULL is a key too.
    n = 30_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 500).cast("string"))).alias("k"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(
            F.timestamp_seconds(F.lit(1_700_000_000) + (F.col("id") * 7919) % (86400 * 90))).alias("t"),
        (F.col("id") % 13).alias("v"),
    )
    ranked = number_versions(df, "k", F.col("t"))
    w = Window.partitionBy("k").orderBy(F.col("t").desc_nulls_last())
    expect_rank = df.withColumn("r", F.rank().over(w)).withColumn("c", F.count(F.lit(1)).over(
        w.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    # RN must fall inside the tie group's range [rank, rank + ties - 1] and be unique per key.
    joined = ranked.join(expect_rank.select("k", "t", "r", "c").distinct(),
                         ranked["k"].eqNullSafe(expect_rank["k"]) & ranked["t"].eqNullSafe(expect_rank["t"]))
    assert joined.where((F.col("RN") < F.col("r")) | (F.col("RN") > F.col("c"))).count() == 0
    assert ranked.groupBy("k").agg(F.countDistinct("RN").alias("d"), F.count(F.lit(1)).alias("n")).where(
        "d != n").count() == 0
    timed = df.where(F.col("t").isNotNull()).withColumn("u", F.unix_micros("t")).withColumn(
        "blk", F.floor(F.col("u") / F.lit(86400 * 1_000_000)))
    got = blocked_running_sums(timed, ["k"], [F.col("u"), F.col("v")], "blk", ["v"])
    plain = timed.withColumn("p", F.sum("v").over(Window.partitionBy("k").orderBy("u", "v").rowsBetween(
        Window.unboundedPreceding, 0)))
    # Rows equal in (k, u, v) may swap places, so compare each such group by its largest total.
    g = got.groupBy("k", "u", "v").agg(F.max("running_v").alias("a"))
    p = plain.groupBy("k", "u", "v").agg(F.max("p").alias("b"))
    both = g.join(p, g["k"].eqNullSafe(p["k"]) & (g["u"] == p["u"]) & (g["v"] == p["v"]))
    assert both.count() == g.count() == p.count()
    assert both.where(F.col("a") != F.col("b")).count() == 0
