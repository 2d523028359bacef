"""Published tables stay readable, and streams keep to their own folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from vigil.plans import summaries as jobs
from vigil.sources.store import claim_folder, write_batch
from vigil.sources.tables import KEPT_VERSIONS, publish_table, publish_tables, read_published, read_published_tables
from vigil.streaming.summaries import fold_deltas, latest_totals


def test_tables_of_two_folders_stay_readable(spark):
    first = jobs.class_stats_job(spark, sf_dir("sf0.001"))
    second = jobs.class_stats_job(spark, sf_dir("odd"))
    jobs.refresh_summaries_job(spark, sf_dir("sf0.001"))
    published = jobs.published_summaries(spark, jobs.published_root(spark, sf_dir("sf0.001")))["class_stats"]
    assert sorted(first.collect()) == sorted(published.collect()) != sorted(second.collect())


def test_republishing_keeps_few_versions(spark, tmp_path):
    path = str(tmp_path / "table")
    for n in range(KEPT_VERSIONS + 2):
        assert publish_table(spark.range(n), path).count() == n
    assert read_published(spark, path).count() == KEPT_VERSIONS + 1
    assert len(os.listdir(path)) == KEPT_VERSIONS


def test_unfinished_version_does_not_count(spark, tmp_path):
    path = str(tmp_path / "table")
    publish_table(spark.range(3), path)
    os.makedirs(f"{path}/version-99999999999999999999")
    assert read_published(spark, path).count() == 3


def test_totals_can_fall_to_nothing(spark, tmp_path):
    path, schema = str(tmp_path), "class STRING, cnt BIGINT"
    for epoch, delta in enumerate([1, -1]):
        fold_deltas(spark.createDataFrame([("insult", delta)], "class string, delta long"), epoch, path, ["class"], schema)
    assert [r["cnt"] for r in latest_totals(spark, path, schema, before=1).collect()] == [1]
    assert latest_totals(spark, path, schema).collect() == []


def test_second_stream_may_not_replace_batches(spark, tmp_path):
    store = str(tmp_path / "store")
    claim_folder(spark, store, "/checkpoints/a")
    write_batch(spark.range(2), store, 0)
    claim_folder(spark, store, "/checkpoints/a/")
    with pytest.raises(ValueError):
        claim_folder(spark, store, "/checkpoints/b")
    assert spark.read.parquet(store).count() == 2


def test_tables_switch_together(spark, tmp_path):
    root, schemas = str(tmp_path), {"a": "id LONG", "b": "id LONG"}
    counts = lambda: [table.count() for table in read_published_tables(spark, root, schemas).values()]
    with pytest.raises(FileNotFoundError):
        counts()
    publish_tables({"a": spark.range(1), "b": spark.range(1)}, root)
    reader = read_published_tables(spark, root, schemas)
    for _ in range(KEPT_VERSIONS + 1):
        # One table gets written, the other breaks off halfway.
        with pytest.raises(Exception, match="broke off"):
            publish_tables({"a": spark.range(2), "b": spark.range(2).select(F.when(F.col("id") == 1, F.raise_error(F.lit("broke off"))).otherwise(F.col("id")).cast("long").alias("id"))}, root)
        assert counts() == [1, 1]
    publish_tables({"a": spark.range(3), "b": spark.range(3)}, root)
    publish_tables({"b": spark.range(4)}, root)
    assert counts() == [3, 4] and [table.count() for table in reader.values()] == [1, 1]
