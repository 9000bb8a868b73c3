"""Streaming cleaning, streaming hourly counts and the incremental merge, with restarts."""

import os

from pyspark.sql import functions as F

from flowforest.operators import cleaning
from flowforest.plans import csv_jobs, processed_merge
from flowforest.streaming import flow_streams
from tests.conftest import as_rows
from tests.flow_rows import flow, frame
from tests.test_csv import full_export, lines_frame


def arrivals():
    return [
        [flow(5, "BENIGN"), flow(6, "DDoS", rate=3.0), flow(7, "BENIGN", rate=float("inf"))],
        [flow(3, "BENIGN", src_ip="10.0.0.9"), flow(6, "DDoS", rate=3.0), flow(8, "Bot", late_hours=30, ts_hour=9)],
        [flow(1, "BENIGN", src_ip="10.0.0.7"), flow(9, "Bot - Attempted"), flow(10, None, rate=4.0)],
    ]


def land(spark, folder, batch, i):
    frame(spark, batch).coalesce(1).write.parquet(os.path.join(folder, f"arrival-{i:03d}"))


def test_clean_stream_equals_batch_cleaning_across_restarts(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "table", "ckpt"))
    batches = arrivals()
    land(spark, landing, batches[0], 0)
    pattern = os.path.join(landing, "*", "*.parquet")
    flow_streams.start_clean_stream(spark, pattern, table, ckpt, frame(spark, []).schema).awaitTermination()
    for i in (1, 2):
        land(spark, landing, batches[i], i)
    flow_streams.start_clean_stream(spark, pattern, table, ckpt, frame(spark, []).schema).awaitTermination()
    got = flow_streams.read_clean_table(spark, table)
    want = cleaning.clean_flow_table(frame(spark, [r for b in batches for r in b]))
    assert as_rows(got.collect(), want.columns) == as_rows(want.collect(), want.columns)
    assert {r.record_id for r in got.collect()} == {1, 6, 8}


def test_hourly_counts_update_late_windows(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "table", "ckpt"))
    batches = arrivals()
    pattern = os.path.join(landing, "*", "*.parquet")
    for i, batch in enumerate(batches):
        land(spark, landing, batch, i)
        flow_streams.start_hourly_counts(spark, pattern, table, ckpt, frame(spark, []).schema).awaitTermination()
    got = {(r.dataset, r.window_start.hour, r.label): r.flows for r in flow_streams.read_hourly_counts(spark, table).collect()}
    assert got[("original", 10, "BENIGN")] == 4
    assert got[("original", 10, "DDoS")] == 1
    assert got[("original", 9, "Bot")] == 1
    assert got[("original", 10, None)] == 1


def test_merge_in_any_grouping_equals_preprocessing(spark, scratch):
    lines = lines_frame(spark).unionByName(full_export(spark))
    want = csv_jobs.preprocess_exports(lines, os.path.join(scratch, "batch"))
    table = os.path.join(scratch, "merged")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    for name in reversed(names):
        processed_merge.merge_exports(lines.filter(F.col("file_name") == name), table)
    assert processed_merge.merge_exports(lines, table) is None
    got = processed_merge.read_processed(spark, table)
    assert as_rows(got.collect(), want.columns) == as_rows(want.collect(), want.columns)
    files = {r.file_name for r in processed_merge.merged_files(spark, table).collect()}
    assert files == set(names)
