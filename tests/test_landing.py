"""Incremental ingestion of landed CSV files: binding, rescue, progress, replay, evolution."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import landing, landing_sql
from lakeshore.streaming import ingest, stock
from lakeshore.streaming.outputs import run_to_end
from tests.compare import assert_same_rows, duckdb_over

_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$")
_INT = re.compile(r"^\s*[+-]?\d+\s*$")


def _parse(value, kind):
    if kind == "string":
        return value, True
    if kind in ("bigint", "int"):
        if not _INT.match(value):
            return None, False
        n = int(value)
        limit = 2**63 if kind == "bigint" else 2**31
        return (n, True) if -limit <= n < limit else (None, False)
    if kind == "double":
        try:
            return float(value), True
        except ValueError:
            return None, False
    if kind == "timestamp":
        if not _ISO.match(value):
            return None, False
        try:
            t = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
        except ValueError:
            return None, False
        return t.astimezone(dt.timezone.utc).replace(tzinfo=None), True
    raise ValueError(kind)


SCHEMA = [("count_id", "bigint"), ("set_num", "string"), ("store_code", "string"), ("quantity", "int"),
          ("unit_price", "double"), ("counted_at", "timestamp")]


def brute_force(files, evolve_extra=()):
    """Expected rows, parsed one record at a time in plain Python."""
    types = dict(SCHEMA)
    out = Counter()
    for path, content in files:
        text = content[1:] if content.startswith("﻿") else content
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        if not records:
            continue
        header, rows = records[0], records[1:]
        for rec in rows:
            values = {c: None for c, _ in SCHEMA}
            extra = {c: None for c in evolve_extra}
            rescued = {}
            for i, value in enumerate(rec):
                name = header[i] if i < len(header) else f"_c{i}"
                if name in types:
                    if value == "":
                        continue
                    parsed, ok = _parse(value, types[name])
                    if ok:
                        values[name] = parsed
                    else:
                        rescued[name] = value
                elif name in extra:
                    extra[name] = value if value != "" else None
                else:
                    rescued[name] = value
            rj = json.dumps(rescued, ensure_ascii=False, separators=(",", ":")) if rescued else None
            out[tuple(values[c] for c, _ in SCHEMA) + (rj, path) + tuple(extra.values())] += 1
    return out


def _rows(df, cols):
    out = Counter()
    for r in df.select(*cols).collect():
        vals = tuple(r)
        norm = tuple(round(v, 6) if isinstance(v, float) else v for v in vals)
        out[norm] += 1
    return out


def _norm_expected(c: Counter) -> Counter:
    return Counter({tuple(round(v, 6) if isinstance(v, float) else v for v in k): n for k, n in c.items()})


def _landed(spark, data_dir):
    return [(r["file_path"], r["content"]) for r in spark.read.parquet(f"{data_dir}/landed_files.parquet").collect()]


COLS = ["count_id", "set_num", "store_code", "quantity", "unit_price", "counted_at", "_rescued_data", "source_file"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = _rows(landing.ingest_landed_files(spark, data_dir), COLS)
    assert got == _norm_expected(brute_force(_landed(spark, data_dir)))


def test_replay_equals_ingest(spark, sf001):
    cols = COLS
    assert _rows(landing.replay_landed_files(spark, sf001), cols) == _rows(landing.ingest_landed_files(spark, sf001), cols)


def test_evolution_adds_currency(spark, sf001):
    evolved = landing.landed_schema_evolution(spark, sf001)
    assert evolved.columns[-1] == "currency"
    got = _rows(evolved, COLS + ["currency"])
    assert got == _norm_expected(brute_force(_landed(spark, sf001), evolve_extra=("currency",)))
    plain = landing.ingest_landed_files(spark, sf001)
    assert plain.count() == evolved.count()


def test_rescued_value_counts(spark, sf001):
    got = {r[0]: (r[1], r[2]) for r in landing.rescued_value_counts(spark, sf001).collect()}
    lines, files = Counter(), {}
    for key, n in brute_force(_landed(spark, sf001)).items():
        if key[6] is None:
            continue
        for name in json.loads(key[6]):
            lines[name] += n
            files.setdefault(name, set()).add(key[7])
    assert got == {k: (lines[k], len(files[k])) for k in lines}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inventory_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(landing.landed_file_inventory(spark, data_dir), duckdb_over(data_dir),
                     landing_sql.LANDED_INVENTORY_SQL)


def _arrive(spark, folder, n, files):
    spark.createDataFrame(
        [(i, p, dt.datetime(2026, 3, 2, 0, 0, i), c) for i, (p, c) in enumerate(files)], ingest.LANDED_FILE_DDL
    ).coalesce(1).write.mode("append").parquet(f"{folder}/arrival={n}")


def test_drift_cases_and_incremental_runs(spark, tmp_path):
    # Made-up landed files for the test, one per drift case.
    first = [("a/1.csv", "id_unused,count_id,quantity\r\nx,1,10\r\n")]
    later = [
        ("a/2.csv", "count_id,quantity\n2,oops\n"),
        ("a/3.csv", "quantity,count_id\n30,3\n"),
        ("a/4.csv", 'count_id,quantity,zone\n4,40,"new, ""quoted"""\n\n'),
        ("a/5.csv", "﻿count_id\n5\n"),
        ("a/6.csv", "count_id,quantity\n"),
    ]
    source = str(tmp_path / "landing")
    paths = ingest.IngestPaths(str(tmp_path / "t"), str(tmp_path / "ck"), str(tmp_path / "schema"))
    _arrive(spark, source, 0, first)
    ingest.ingest(spark, ingest.read_landed_stream(spark, source), "drift_check", paths)
    assert spark.table("drift_check").count() == 1
    _arrive(spark, source, 1, later)
    ingest.ingest(spark, ingest.read_landed_stream(spark, source), "drift_check", paths)
    ingest.ingest(spark, ingest.read_landed_stream(spark, source), "drift_check", paths)
    got = {(r["count_id"], r["quantity"], r["_rescued_data"]) for r in spark.table("drift_check").collect()}
    assert got == {
        (1, 10, '{"id_unused":"x"}'),
        (2, None, '{"quantity":"oops"}'),
        (3, 30, None),
        (4, 40, '{"zone":"new, \\"quoted\\""}'),
        (5, None, None),
    }
    stored = ingest.load_schema(spark, str(tmp_path / "schema"), ingest.STOCK_COUNT_SCHEMA)
    assert [f.name for f in stored.fields] == [c for c, _ in SCHEMA]
    spark.sql("DROP TABLE drift_check")



def test_stock_count_totals_match_brute_force(spark, odd):
    want = {}
    for key, n in brute_force(_landed(spark, odd)).items():
        _, set_num, store, qty, _, counted_at, _, _ = key
        day = counted_at.date() if counted_at else None
        w = want.setdefault((store, day), [0, 0, 0, set()])
        w[0] += n
        if qty is not None:
            w[1] += n
            w[2] += qty * n
        if set_num is not None:
            w[3].add(set_num)
    got = {(r["store_code"], r["count_date"]): (r["line_count"], r["counted_lines"], r["total_quantity"],
                                                r["distinct_sets"])
           for r in landing.stock_count_totals(spark, odd).collect()}
    assert got == {k: (v[0], v[1], v[2] if v[1] else None, len(v[3])) for k, v in want.items()}


def test_evolution_adds_columns_without_rewriting_rows(spark, tmp_path):
    import os

    # Made-up landed files for the test: the second brings a new column.
    source = str(tmp_path / "landing")
    paths = ingest.IngestPaths(str(tmp_path / "t"), str(tmp_path / "ck"), str(tmp_path / "schema"))
    _arrive(spark, source, 0, [("b/1.csv", "count_id,quantity\n1,10\n")])
    ingest.ingest(spark, ingest.read_landed_stream(spark, source), "evolve_check", paths, evolve=True)
    first = {f: os.path.getmtime(os.path.join(dp, f)) for dp, _, fs in os.walk(paths.table_path) for f in fs}
    _arrive(spark, source, 1, [("b/2.csv", "count_id,quantity,zone,Quantity\n2,20,north,7\n")])
    ingest.ingest(spark, ingest.read_landed_stream(spark, source), "evolve_check", paths, evolve=True)
    rows = {r["count_id"]: (r["quantity"], r["zone"], r["_rescued_data"]) for r in spark.table("evolve_check").collect()}
    assert rows == {1: (10, None, None), 2: (20, "north", '{"Quantity":"7"}')}
    assert spark.table("evolve_check").columns[-1] == "zone"
    after = {f: os.path.getmtime(os.path.join(dp, f)) for dp, _, fs in os.walk(paths.table_path) for f in fs}
    assert all(after[f] == t for f, t in first.items())
    stored = ingest.load_schema(spark, str(tmp_path / "schema"), ingest.STOCK_COUNT_SCHEMA)
    assert [f.name for f in stored.fields][-1] == "zone"
    versions = sorted(n for n in os.listdir(tmp_path / "schema") if not n.startswith("."))
    assert versions == ["000000000000.schema.json", "000000000001.schema.json"]
    spark.sql("DROP TABLE evolve_check")


def test_stock_by_item_type_matches_brute_force(spark, odd):
    from lakeshore.plans import catalog_sql

    types = {r[0]: r[1] for r in duckdb_over(odd).execute(
        f"SELECT SetNumber, MinifigType FROM ({catalog_sql.CURRENT_ITEMS_SQL})").fetchall()}
    want = {}
    for key, n in brute_force(_landed(spark, odd)).items():
        kind = types.get(key[1]) if key[1] is not None else None
        w = want.setdefault(kind, [0, 0, False])
        w[0] += n
        if key[3] is not None:
            w[1] += key[3] * n
            w[2] = True
    got = {r["MinifigType"]: (r["line_count"], r["total_quantity"])
           for r in landing.stock_counts_by_item_type(spark, odd).collect()}
    assert got == {k: (v[0], v[1] if v[2] else None) for k, v in want.items()}


def test_first_run_infers_and_stores_the_schema(spark, tmp_path):
    # Made-up landed files for the test, one per drift case.
    source = str(tmp_path / "landing")
    paths = ingest.IngestPaths(str(tmp_path / "t"), str(tmp_path / "ck"), str(tmp_path / "schema"))
    _arrive(spark, source, 0, [("c/1.csv", "id,v,at\n1,10,2026-03-02T10:00:00Z\n")])
    ingest.ingest(spark, ingest.read_landed_stream(spark, source), "infer_check", paths, schema=None)
    stored = ingest.load_schema(spark, str(tmp_path / "schema"), ingest.STOCK_COUNT_SCHEMA)
    assert [(f.name, f.dataType.simpleString()) for f in stored.fields] == [
        ("id", "int"), ("v", "int"), ("at", "timestamp")]
    later = [("c/2.csv", "id,v\n2,oops\n"), ("c/3.csv", "v,id\n30,3\n"), ("c/4.csv", "id,v,z\n4,40,new\n"),
             ("c/5.csv", "id\n5\n")]
    _arrive(spark, source, 1, later)
    ingest.ingest(spark, ingest.read_landed_stream(spark, source), "infer_check", paths, schema=None)
    got = {(r["id"], r["v"], r["_rescued_data"]) for r in spark.table("infer_check").collect()}
    assert got == {(1, 10, None), (2, None, '{"v":"oops"}'), (3, 30, None), (4, 40, '{"z":"new"}'), (5, None, None)}
    spark.sql("DROP TABLE infer_check")


def _resent_by_brute_force(files):
    """Compares every resent file with every earlier one, row by row."""
    rows = {path: Counter() for path, _, _ in files}
    for row, times in brute_force([(path, content) for path, _, content in files]).items():
        *values, path = row
        rows[path][tuple(values)] += times
    found = set()
    for path, landed, _ in files:
        earlier = sorted((at, other) for other, at, _ in files if (at, other) < (landed, path))
        original = next((other for _, other in earlier if rows[path] <= rows[other]), None)
        if path.endswith("-resend.csv") and rows[path] and original:
            found.add((path, landed, sum(rows[path].values()), original))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_resent_files_match_brute_force(spark, data_root, folder):
    files = [tuple(r) for name in ("landed_files", "late_landed_files") for r in spark.read.parquet(
        f"{data_root}/{folder}/{name}.parquet").select("file_path", "landed_at", "content").collect()]
    found = [tuple(r) for r in landing.resent_landed_files(spark, f"{data_root}/{folder}").collect()]
    assert len(found) == len(set(found))
    assert set(found) == _resent_by_brute_force(files)
    assert found


def test_resent_files_with_repeats_ties_and_cuts(spark, tmp_path):
    # Files made up for this test.
    head, a, b = "count_id,set_num,store_code,quantity\n", "1,x-1,S,2\n", "2,,S,\n"
    at = dt.datetime(2026, 3, 3)
    files = [
        ("a.csv", at, head + a + a + b),
        ("b-resend.csv", at, head + b + a),  # cut short, in another order; as early as a.csv
        ("c-resend.csv", at, head + a + a + a),  # one repeat more than any earlier file
        ("d-resend.csv", at + dt.timedelta(1), "﻿" + head.replace("\n", "\r\n") + a.replace("\n", "\r\n")),
        ("e-resend.csv", at + dt.timedelta(1), head),  # no rows
        ("f-resend.CSV", at + dt.timedelta(1), head + a),
        ("0-resend.csv", at - dt.timedelta(1), head + b + b),  # earlier than what it could repeat
    ]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(files)], ingest.LANDED_FILE_DDL)
    table.where("file_id < 4").write.parquet(f"{tmp_path}/landed_files.parquet")
    table.where("file_id >= 4").write.parquet(f"{tmp_path}/late_landed_files.parquet")
    found = {tuple(r) for r in landing.resent_landed_files(spark, str(tmp_path)).collect()}
    assert found == {("b-resend.csv", at, 2, "a.csv"), ("d-resend.csv", at + dt.timedelta(1), 1, "a.csv")}
    assert found == _resent_by_brute_force(files)


def _all_files(spark, data_dir):
    return [tuple(r) for name in ("landed_files", "late_landed_files") for r in spark.read.parquet(
        f"{data_dir}/{name}.parquet").select("file_path", "landed_at", "content").collect()]


def _stock_by_brute_force(files):
    """(store, set) to quantity, time and file of the newest count, and how many counts are unusable."""
    landed = {path: at for path, at, _ in files}
    newest, unusable = {}, 0
    for (count_id, set_num, store, quantity, _, counted, _, path), n in brute_force([(p, c) for p, _, c in files]).items():
        if None in (store, set_num, quantity, counted):
            unusable += n
            continue
        order = (counted, landed[path], path.encode(), count_id is not None, count_id or 0, quantity)
        newest[store, set_num] = max(newest.get((store, set_num), order), order)
    return {key: (v[5], v[0], v[2].decode()) for key, v in newest.items()}, unusable


def _levels(stored):
    rows = stored.collect()
    found = {(r["store_code"], r["set_num"]): (r["quantity"], r["counted_at"], r["source_file"]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_stock_matches_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert _levels(landing.current_stock_levels(spark, data_dir)) == _stock_by_brute_force(_all_files(spark, data_dir))[0]


def test_stock_does_not_depend_on_the_order_of_loads(spark, odd, tmp_path):
    """Files land in several runs, newest first and some twice; each run reads only what is new."""
    files = _all_files(spark, odd)
    want, unusable = _stock_by_brute_force(files)
    source = f"{tmp_path}/landing"
    levels, rest = stock.stock_output(f"{tmp_path}/levels"), stock.unusable_output(f"{tmp_path}/unusable")
    third = len(files) // 3
    for n, part in enumerate((files[2 * third :], files[third : 2 * third], files[: third], files[third : 2 * third])):
        spark.createDataFrame([(i, *row) for i, row in enumerate(part)], ingest.LANDED_FILE_DDL).coalesce(1).write.mode(
            "append").parquet(source)
        run_to_end(stock.counted_rows(ingest.read_landed_stream(spark, source)), [levels, rest], f"{tmp_path}/checkpoint")
        if n == 2:
            assert _levels(stock.read_stock(spark, levels)) == want
            kept = stock.read_unusable(spark, rest)
            assert kept.count() == unusable and kept.where("source_file IS NULL").count() == 0
    assert len(levels.committed(spark)) == 4
    assert _levels(stock.read_stock(spark, levels)) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_purged_files_match_brute_force(spark, data_root, folder):
    files = _all_files(spark, f"{data_root}/{folder}")
    by_file = {path: Counter() for path, _, _ in files}
    for (*values, path), n in brute_force([(path, content) for path, _, content in files]).items():
        by_file[path][tuple(values)] += n
    order = sorted((at, path) for path, at, _ in files)
    want = Counter()
    for i, (_, path) in enumerate(order):
        if not any(by_file[path] <= by_file[other] for _, other in order[:i]):
            want.update({(*values, path): n for values, n in by_file[path].items()})
    assert _rows(landing.purge_double_loads(spark, f"{data_root}/{folder}"), COLS) == _norm_expected(want)


def test_purge_is_one_switch_and_loading_goes_on(spark, tmp_path, monkeypatch):
    # Made-up landed files for the test.
    head, source = "count_id,quantity\n", f"{tmp_path}/landing"
    paths = ingest.IngestPaths(f"{tmp_path}/t", f"{tmp_path}/ck", f"{tmp_path}/schema")

    def load(n, files):
        _arrive(spark, source, n, files)
        ingest.ingest(spark, ingest.read_landed_stream(spark, source), "purge_check", paths)

    def purge():
        landed = spark.read.parquet(source).select("file_path", "landed_at").withColumnRenamed("file_path", "file")
        landing.purge_repeated_files(spark, "purge_check", landed)
        return sorted(r["source_file"] for r in spark.table("purge_check").collect())

    load(0, [("1.csv", head + "1,1\n2,2\n"), ("2.csv", head + "2,2\n"), ("3.csv", head + "2,3\n")])
    with monkeypatch.context() as broken:
        broken.setattr("lakeshore.operators.tables._swap_in", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            purge()
    assert spark.table("purge_check").count() == 4
    assert purge() == ["1.csv", "1.csv", "3.csv"]
    place = spark.sql("DESCRIBE TABLE EXTENDED purge_check").where("col_name = 'Location'").first()[1]
    assert purge() == ["1.csv", "1.csv", "3.csv"]
    assert spark.sql("DESCRIBE TABLE EXTENDED purge_check").where("col_name = 'Location'").first()[1] == place
    load(1, [("4.csv", head + "4,4\n")])
    assert spark.table("purge_check").count() == 4
    spark.sql("DROP TABLE purge_check")


def test_long_files_are_cut_between_records(spark):
    # Files made up for the test: quoted line breaks and commas, doubled and stray quotes, blank lines.
    pick = random.Random(4)
    fields = ['plain', '"two\nlines"', '"a ""b"", c"', '""', '', '"\r\n"', 'ü', '"""x"""', '"end"more']
    texts = ["\ufeffid,a,b\n" + "".join(
        ",".join([str(i), pick.choice(fields), pick.choice(fields)]) + pick.choice(["\n", "\r\n", "\n\n"]) for i in range(200))
        for _ in range(6)]
    texts += [texts[0] + '9,5" wide,"x\ny"\n' + texts[1], "\n" * 300 + texts[2], "id\n", "", None]
    files = spark.createDataFrame([(str(i), None, text) for i, text in enumerate(texts)],
                                  "file_path string, landed_at timestamp, content string")
    expected = Counter()
    for i, text in enumerate(texts):
        header, *records = [r for r in csv.reader(io.StringIO((text or "").removeprefix("\ufeff"), newline="")) if r] or [[]]
        expected.update((str(i), tuple(header), tuple(r)) for r in records)
    for part_bytes in (64, 1000):
        found = ingest.split_records(files, part_bytes).collect()
        assert Counter((r["file_path"], tuple(r["header"]), tuple(r["fields"])) for r in found) == expected
    long = "id,a\n" + "".join(f"{i},{pick.random()}\n" for i in range(300_000))
    records = ingest.split_records(spark.createDataFrame([("long", None, long)], files.schema), 1 << 21)
    by_task = [r["count"] for r in records.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(by_task) == 300_000 and len(by_task) > 1
