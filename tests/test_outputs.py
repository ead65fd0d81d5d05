"""Sinks: CSV round trips, new-folder writes and restartable output."""

import os
import threading
import time

import pytest
from pyspark.sql import functions as F

from monthcast.operators.series import nest_series
from monthcast.plans.profile_job import ProfileInputs, brand_market_series
from monthcast.sources import csv_export, outputs
from tests.compare import spark_rows
from tests.fixtures import HOMOLOGATIONS, golden_inputs
from monthcast.sources.tables import PRODUCTS_SCHEMA, HOMOLOGATIONS_SCHEMA

# Made-up product names that are hard to carry through CSV.
ODD_NAMES = [
    ("P1", 'Pad "sport", front'),
    ("P2", "line one\nline two\ttab"),
    ("P3", "  padded  "),
    ("P4", ""),
    ("P9", None),
    ("P5", "Łódź – Ärger – Привет"),
]


def odd_inputs(spark):
    base = golden_inputs(spark)
    homs = HOMOLOGATIONS + [("P5", "G1:Acme:Extra:E1"), ("P9", "G1:Acme:Extra:E2")]
    return ProfileInputs(
        spark.createDataFrame(ODD_NAMES, PRODUCTS_SCHEMA),
        spark.createDataFrame(homs, HOMOLOGATIONS_SCHEMA),
        base.sales,
    )


def test_flat_csv_round_trip(spark, scratch):
    series = brand_market_series(odd_inputs(spark), "acme", "it", "20170630", 3, strict=False)
    path = os.path.join(scratch, "flat")
    csv_export.write_csv_flat(series, path)
    back = csv_export.read_csv_flat(spark, path)
    assert spark_rows(back) == spark_rows(series)
    with pytest.raises(Exception):
        csv_export.write_csv_flat(series, path)


def test_nested_csv_round_trip(spark, scratch):
    series = brand_market_series(odd_inputs(spark), "acme", "it", "20170630", 3, strict=False)
    nested = nest_series(series)
    path = os.path.join(scratch, "nested")
    csv_export.write_csv_nested(nested, path)
    text = csv_export.read_csv_nested(spark, path)
    decoded = csv_export.decode_series(text)
    want = {r["id"]: (r["name"], {k: tuple(v) for k, v in r["months"].items()}) for r in nested.collect()}
    got = {r["id"]: (r["name"], {k: tuple(v) for k, v in r["months"].items()}) for r in decoded.collect()}
    assert got == want
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        csv_export.write_csv_nested(nested, path)
    assert sorted(os.listdir(path)) == before


def test_new_folder_write_refuses_existing(spark, scratch):
    df = spark.range(3)
    path = os.path.join(scratch, "out")
    outputs.write_new_parquet(df, path)
    with pytest.raises(Exception):
        outputs.write_new_parquet(df, path)


def test_interrupted_run_is_never_read(spark, scratch):
    """Cancel a run while it writes, rerun, and read exactly one clean result."""
    series = brand_market_series(golden_inputs(spark), "acme", "it", "20170630", 2, strict=False)
    pause = F.expr("reflect('java.lang.Thread', 'sleep', cast(300 as bigint))")
    slow = series.repartition(6).where(pause.isNull())
    path = os.path.join(scratch, "restartable")
    sc = spark.sparkContext
    failures = []

    def stopped_run():
        sc.setJobGroup("stopped-run", "interrupted profile write", interruptOnCancel=True)
        try:
            outputs.write_committed(slow, path)
        except Exception as exc:
            failures.append(exc)

    worker = threading.Thread(target=stopped_run)
    worker.start()
    time.sleep(1.5)
    sc.cancelJobGroup("stopped-run")
    worker.join()
    assert failures, "the first run should have been stopped"
    assert outputs.latest_commit(spark, path) is None

    outputs.write_committed(series, path)
    assert spark_rows(outputs.read_committed(spark, path)) == spark_rows(series)
    outputs.write_committed(series, path)
    back = outputs.read_committed(spark, path)
    assert spark_rows(back) == spark_rows(series)
    assert back.groupBy("id", "monthNum").count().where("count > 1").count() == 0


def test_change_log_newest_row_and_compaction(spark, scratch):
    from monthcast.streaming import changelog

    path = os.path.join(scratch, "log")
    def rows(data):
        return spark.createDataFrame(data, "k string, v bigint")

    changelog.append_changes(rows([("a", 1), ("b", 1)]), path, 0)
    changelog.append_changes(rows([("a", 2)]), path, 1)
    changelog.append_changes(rows([("a", 2)]), path, 1)  # a replayed batch
    assert {r["k"]: r["v"] for r in changelog.current(spark, path, ["k"]).collect()} == {"a": 2, "b": 1}
    changelog.compact(spark, path, ["k"], 1)
    changelog.append_changes(rows([("b", 5), ("c", 7)]), path, 2)
    assert {r["k"]: r["v"] for r in changelog.current(spark, path, ["k"]).collect()} == {"a": 2, "b": 5, "c": 7}
    changelog.compact(spark, path, ["k"], 2)
    changelog.compact(spark, path, ["k"], 2)
    assert {r["k"]: r["v"] for r in changelog.current(spark, path, ["k"]).collect()} == {"a": 2, "b": 5, "c": 7}


@pytest.mark.parametrize("whole_every", [1, 2, 8])
def test_incremental_merge_equals_full_run_and_survives_a_stop(spark, scratch, monkeypatch, whole_every):
    import datetime as dt

    from monthcast.streaming import incremental
    from tests.fixtures import LOADED, SALES, sale_row, sales_frame

    monkeypatch.setattr(incremental, "WHOLE_EVERY", whole_every)
    early = [sale_row(*r, loaded=LOADED - dt.timedelta(days=30)) for r in SALES[:8]]
    late = [sale_row(*r, loaded=LOADED + dt.timedelta(days=1)) for r in SALES[8:12]]
    later = [sale_row(*r, loaded=LOADED + dt.timedelta(days=1, hours=1)) for r in SALES[12:]]
    base = golden_inputs(spark)
    args = ("acme", "it", dt.date(2017, 6, 30), 2, os.path.join(scratch, "store"))
    store = args[-1]
    stopped = ProfileInputs(base.products, base.homologations, sales_frame(spark, early + late))
    incremental.build_store(stopped, *args, LOADED)
    # A merge that stops after it has written all its rows, just before it is recorded.
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "_record", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.merge_deliveries(stopped, *args)
    # It is done again with sales that were delivered in the meantime.
    inputs = ProfileInputs(base.products, base.homologations, sales_frame(spark, early + late + later))
    assert incremental.merge_deliveries(inputs, *args) is True
    assert incremental.merge_deliveries(inputs, *args) is False
    full = brand_market_series(inputs, "acme", "it", "20170630", 2, strict=False)
    assert spark_rows(incremental.read_store(inputs, store)) == spark_rows(full)
    late += later

    # A delivery that comes after the merge is counted by the next one, and only once.
    newest = [sale_row(*r, loaded=LOADED + dt.timedelta(days=2)) for r in SALES[:3]]
    grown = ProfileInputs(base.products, base.homologations, sales_frame(spark, early + late + newest))
    assert incremental.merge_deliveries(grown, *args) is True
    assert incremental.merge_deliveries(grown, *args, LOADED) is False
    full = brand_market_series(grown, "acme", "it", "20170630", 2, strict=False)
    assert spark_rows(incremental.read_store(grown, store)) == spark_rows(full)
