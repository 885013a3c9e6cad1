import datetime as dt
import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import catalog_frame, rows_of, scan_row, scans_frame
from scanpanel import jobs
from scanpanel.plans.panel import CURRENT_COLUMNS, current_panel
from scanpanel.plans.store import PanelStore, full_load, merge_delivery
from scanpanel.sources.csv_io import read_csv, write_csv
from scanpanel.sources.scans import SCAN_SCHEMA
from scanpanel.streaming.panel_stream import maintain_panel, scan_stream


def _rows():
    t = lambda d: dt.datetime(2017, 1, 1) + dt.timedelta(days=d)
    return [
        scan_row(month=1, loaded_at=t(40), quant_mon=5.0),
        scan_row(month=1, loaded_at=t(400), quant_mon=7.0),                      # late restatement
        scan_row(month=2, upc="000000000024", loaded_at=t(70)),
        scan_row(month=2, upc="000000000024", loaded_at=t(70)),                  # exact repeat
        scan_row(month=3, upc="000000000031", loaded_at=t(95), price_mon=-1.0),  # bad row
        scan_row(month=3, upc="000000000031", loaded_at=t(500), brandname=" Brand Z "),
        scan_row(month=4, store=3, loaded_at=t(130), qty=None),
    ]


def test_merge_equals_full_reload_for_every_cutoff_and_is_idempotent(spark, scratch):
    scans = scans_frame(spark, _rows())
    catalog = catalog_frame(spark)
    want = rows_of(current_panel(scans, catalog).select(*CURRENT_COLUMNS))
    for k, cutoff in enumerate([dt.datetime(2016, 1, 1), dt.datetime(2017, 3, 1), dt.datetime(2018, 1, 1)]):
        store = PanelStore(spark, os.path.join(scratch, f"cut{k}"))
        full_load(store, scans.where(scans.loaded_at < cutoff), catalog, "before")
        delivery = scans.where(scans.loaded_at >= cutoff)
        merge_delivery(store, delivery, catalog, "delivery")
        assert rows_of(store.panel().select(*CURRENT_COLUMNS)) == want
        merge_delivery(store, delivery, catalog, "delivery")
        assert rows_of(store.panel().select(*CURRENT_COLUMNS)) == want
        assert store.quarantine().count() == 1


def test_a_merge_stopped_before_it_ends_changes_nothing_and_can_run_again(spark, scratch, monkeypatch):
    scans, catalog = scans_frame(spark, _rows()), catalog_frame(spark)
    cutoff = dt.datetime(2017, 3, 20)
    store = PanelStore(spark, scratch)
    full_load(store, scans.where(scans.loaded_at < cutoff), catalog, "before")
    before = rows_of(store.panel())
    delivery = scans.where(scans.loaded_at >= cutoff)

    def stop(read, versions):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(store, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_delivery(store, delivery, catalog, "delivery")
    assert before and rows_of(store.panel()) == before
    merge_delivery(store, delivery, catalog, "delivery")
    assert rows_of(store.panel()) == rows_of(current_panel(scans, catalog))


def test_a_delivery_merged_during_another_one_is_not_lost(spark, scratch, monkeypatch):
    scans, catalog = scans_frame(spark, _rows()), catalog_frame(spark)
    store, other = PanelStore(spark, scratch), PanelStore(spark, scratch)
    write, first, second = store._write_version, scans.where("month in (1, 3)"), scans.where("month in (2, 4) or quant_mon = 7")

    def overtaken(rows):
        monkeypatch.setattr(store, "_write_version", write)
        merge_delivery(other, second, catalog, "second")
        return write(rows)

    monkeypatch.setattr(store, "_write_version", overtaken)
    merge_delivery(store, first, catalog, "first")
    assert rows_of(store.panel()) == rows_of(current_panel(scans, catalog))


def test_a_merge_rewrites_only_rows_of_its_own_stores(spark, scratch, monkeypatch):
    scans = scans_frame(spark, [scan_row(store=s, month=m) for s in (1, 2, 3) for m in (1, 2)]
                        + [scan_row(store=1, loaded_at=dt.datetime(2018, 1, 1), quant_mon=9.0)])
    catalog, store, other = catalog_frame(spark), PanelStore(spark, scratch), PanelStore(spark, scratch)
    merge_delivery(store, scans.where("store = 1 and quant_mon = 3"), catalog, "one")
    (first,), publish, write, written = store.versions()[1], store._publish, store._write_version, []

    def overtaken(read, versions):
        monkeypatch.setattr(store, "_publish", publish)
        merge_delivery(other, scans.where("store = 3"), catalog, "three")
        publish(read, versions)

    monkeypatch.setattr(store, "_publish", overtaken)
    monkeypatch.setattr(store, "_write_version", lambda rows: written.append(write(rows)) or written[-1])
    merge_delivery(store, scans.where("store = 2"), catalog, "two")
    assert len(written) == 1 and all(len(v) == 3 and first in v for v in store.versions().values())
    before = store.versions()
    merge_delivery(store, scans.where("quant_mon = 9"), catalog, "restated")
    after = store.versions()
    assert after[2] == before[2] and set(before[1]) - set(after[1]) == {first}
    assert rows_of(store.panel()) == rows_of(current_panel(scans, catalog))
    monkeypatch.setattr("scanpanel.plans.store.MOST_VERSIONS", 3)
    merge_delivery(store, scans.where("store = 2"), catalog, "two")
    assert [len(v) for v in store.versions().values()] == [1, 1]
    assert rows_of(store.panel()) == rows_of(current_panel(scans, catalog))


def test_chains_merging_at_the_same_time_give_the_whole_panel(spark, sf0001):
    merged = jobs.merge_concurrent_deliveries(spark, sf0001)
    assert rows_of(merged) == rows_of(jobs.current_scan_panel(spark, sf0001))


def test_a_store_without_good_rows_is_an_empty_panel(spark, scratch):
    bad = scans_frame(spark, [scan_row(price_mon=-1.0)])
    store = PanelStore(spark, scratch)
    assert merge_delivery(store, bad, catalog_frame(spark), "bad") == []
    assert store.panel().columns == SCAN_SCHEMA.names and store.panel().count() == 0
    assert full_load(store, bad, catalog_frame(spark), "bad").count() == 0


def test_a_stream_with_its_own_root_resumes(spark, sf0001, scratch):
    for name in ("cereal_scans", "product_catalog"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch}/in/{name}.parquet")
    first = rows_of(jobs.stream_scan_panel(spark, f"{scratch}/in", root=f"{scratch}/kept"))
    versions = PanelStore(spark, f"{scratch}/kept").versions()
    assert rows_of(jobs.stream_scan_panel(spark, f"{scratch}/in", root=f"{scratch}/kept")) == first
    assert PanelStore(spark, f"{scratch}/kept").versions() == versions


def test_quarantine_keeps_earlier_loads(spark, scratch):
    store = PanelStore(spark, scratch)
    scans = scans_frame(spark, _rows())
    full_load(store, scans, catalog_frame(spark), "load-1")
    full_load(store, scans, catalog_frame(spark), "load-1")
    full_load(store, scans, catalog_frame(spark), "load-2")
    counts = {r.load_id: r["count"] for r in store.quarantine().groupBy("load_id").count().collect()}
    assert counts == {"load-1": 1, "load-2": 1}


def test_stream_in_batches_with_restart(spark, scratch):
    rows = _rows()
    src = os.path.join(scratch, "incoming")
    os.makedirs(src)
    schema = pa.schema([(f.name, {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(),
                                  "double": pa.float64(), "timestamp_ntz": pa.timestamp("us")}[f.dataType.simpleString()])
                        for f in SCAN_SCHEMA.fields])
    # Newest rows first, so restatements arrive before the rows they replace.
    order = list(reversed(rows))

    def drop(i):
        table = pa.Table.from_pylist([order[i]], schema=schema)
        pq.write_table(table, os.path.join(src, f"cereal_scans_{i:03d}.parquet"))

    store = PanelStore(spark, os.path.join(scratch, "table"))
    ckpt = os.path.join(scratch, "ckpt")
    catalog = catalog_frame(spark)
    for i in range(4):
        drop(i)
    maintain_panel(scan_stream(spark, src, files_per_batch=1), catalog, store, ckpt).awaitTermination()
    for i in range(4, len(order)):   # a restarted query resumes where the checkpoint ends
        drop(i)
    maintain_panel(scan_stream(spark, src, files_per_batch=2), catalog, store, ckpt).awaitTermination()
    want = rows_of(current_panel(scans_frame(spark, rows), catalog).select(*CURRENT_COLUMNS))
    assert rows_of(store.panel().select(*CURRENT_COLUMNS)) == want
    assert store.quarantine().count() == 1


def test_csv_round_trip_keeps_text_and_doubles(spark, scratch):
    # Made-up labels with commas, quotes, non-ASCII letters and an embedded line break.
    rows = [(1, "Crunch, \"Extra\" Édition", 0.1 + 0.2, None), (2, "Línea\nDos", 1e-300, 3.0), (3, None, None, 2.5)]
    df = spark.createDataFrame(rows, "id bigint, label string, x double, y double")
    folder = os.path.join(scratch, "csv")
    write_csv(df, folder)
    assert glob.glob(os.path.join(folder, "*.csv"))
    back = read_csv(spark, folder, df.schema)
    assert rows_of(back) == rows_of(df)


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, scratch):
    for name in ("cereal_scans", "product_catalog"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    want = {r["month"]: round(r["sales"], 4) for r in jobs.monthly_sales(spark, sf0001).collect()}
    got = {r["month"]: round(r["sales"], 4) for r in jobs.stream_monthly_sales(spark, scratch).collect()}
    assert want and got == want
