"""Readers: JSON pages, SQL on a path, dated folders."""

from __future__ import annotations

import datetime as dt

from lakeshore.operators import curate
from lakeshore.plans import catalog
from lakeshore.sources.catalog import read_pages
from tests.compare import rows_of


def test_json_pages_round_trip_and_glob(spark, odd, tmp_path):
    pages = catalog.pages(spark, odd)
    for i, part in enumerate([pages.where("page_id % 2 = 0"), pages.where("page_id % 2 = 1")]):
        part.write.json(str(tmp_path / f"snap{i}"))
    back = read_pages(spark, str(tmp_path / "snap*"), fmt="json")
    assert rows_of(curate.curate_items(back)) == rows_of(curate.curate_items(pages))
    # A glob over two copies of the same pages keeps both copies.
    pages.write.json(str(tmp_path / "copy" / "a"))
    pages.write.json(str(tmp_path / "copy" / "b"))
    assert read_pages(spark, str(tmp_path / "copy" / "*"), fmt="json").count() == 2 * pages.count()


def test_stream_path_for_a_single_file_in_an_awkward_folder(spark, odd, tmp_path):
    from lakeshore import storage
    from lakeshore.streaming import scores

    folder = tmp_path / "data [v1]"
    spark.read.parquet(f"{odd}/score_events.parquet").write.parquet(str(folder / "events"))
    one = sorted(p for p in (folder / "events").iterdir() if p.name.endswith(".parquet"))[0]
    glob = storage.stream_source_path(spark, str(one))
    assert spark.read.parquet(glob).count() == spark.read.parquet(storage.escape_glob(str(one))).count()
    rows = []
    q = scores.read_score_stream(spark, str(folder / "events")).writeStream.foreachBatch(
        lambda df, _: rows.append(df.count())).trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "ck")).start()
    q.awaitTermination()
    assert sum(rows) == spark.read.parquet(f"{odd}/score_events.parquet").count()
