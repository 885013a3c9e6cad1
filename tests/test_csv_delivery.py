import datetime as dt
import os

import pytest

from helpers import catalog_frame, rows_of
from scanpanel import jobs
from scanpanel.plans.store import PanelStore
from scanpanel.sources.csv_delivery import delivered_lines, fitting_rows
from scanpanel.sources.scans import SCAN_SCHEMA, SchemaMismatch, read_scans

GOOD = dict(store="1", month="2", upc='"000000000017"', brandname='"Brand A"', manufacturername='"Firm A"', kids="0", qty="10.0",
            quant_mon="3.0", price_mon="5.5", loaded_at="2017-02-05T01:02:03.000004")


def _line(names, **values):
    return ",".join((GOOD | values).get(n, "NA") for n in names)


def _write(folder, name, names, *lines, end="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(end.join([",".join(names), *lines]) + end)


def test_quoted_texts_stay_and_bare_na_is_missing(spark, scratch):
    names = SCAN_SCHEMA.names
    texts = ["NA", "", "  ", 'a "b", c', "two\r\nlines\n", "Müsli ☀"]
    quoted = ['"' + t.replace('"', '""') + '"' for t in texts]
    _write(scratch, "a.csv", names, *(_line(names, promo_note=q, store=str(k)) for k, q in enumerate(quoted)))
    _write(scratch, "b.csv", names[::-1], _line(names[::-1], store="6", kids="NA"), end="\r\n")  # other order of columns and line ends
    _write(scratch, "c.csv", names)
    open(os.path.join(scratch, "empty.csv"), "w").close()
    rows = {r["store"]: r for r in fitting_rows(delivered_lines(spark, scratch)).collect()}
    assert [rows[k]["promo_note"] for k in range(6)] == texts
    assert rows[6]["promo_note"] is None and rows[6]["kids"] is None and rows[6]["price_mon"] == 5.5
    assert rows[6]["loaded_at"] == dt.datetime(2017, 2, 5, 1, 2, 3, 4)


def test_parts_of_a_large_file_make_the_same_rows(spark, scratch):
    """Rows whose quoted texts span lines, cut anywhere; the texts are made up to look like the ends of rows."""
    names = SCAN_SCHEMA.names
    texts = ['1,"2"\n\n3,"', "\n" * 40, 'a"\n"b\n,"\r\n', "plain", "NA", '5" x'] * 5
    lines = [_line(names, promo_note='"' + t.replace('"', '""') + '"', store=str(k)) for k, t in enumerate(texts)]
    lines[7:7] = ["1,2,3", _line(names, promo_note='5" pipe', store="-1")]
    _write(scratch, "a file.csv", names, *lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "499")
    try:
        rows = delivered_lines(spark, scratch).select("store", "promo_note", "problem", "file").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = {r["store"]: r["promo_note"] for r in rows if r["problem"] is None}
    assert len(rows) == len(lines) and found == dict(enumerate(texts)) | {-1: '5" pipe'}
    assert [r["file"].rsplit("/", 1)[1] for r in rows if r["problem"]] == ["a file.csv"]


def test_lines_that_do_not_fit_are_kept_apart(spark, scratch):
    names = SCAN_SCHEMA.names
    files, source, root = (os.path.join(scratch, n) for n in ("files", "source", "root"))
    catalog_frame(spark).write.parquet(f"{source}/product_catalog.parquet")
    _write(files, "a.csv", names, _line(names), "1,2,3", _line(names, store="2", qty="ten", month='"x"'), _line(names, store="3") + ",1",
           _line(names, store="4", qty="-1"))
    panel = jobs.load_csv_delivery(spark, files, source, root)
    assert rows_of(panel, "store", "month") == [(1, 2)]
    store = PanelStore(spark, root)
    assert rows_of(store.quarantine(), "store", "reason") == [(4, "bad_pack_size")]
    lines = {r["problem"]: r for r in store.rejected_lines().orderBy("line").collect()}
    assert store.rejected_lines().count() == 3 and set(lines) == {"fields", "month, qty"}
    assert '"qty":"ten"' in lines["month, qty"]["line"] and lines["fields"]["file"].endswith("a.csv")


def test_a_file_without_a_declared_column_is_an_error(spark, scratch):
    names = [n for n in SCAN_SCHEMA.names if n != "qty"]
    _write(scratch, "a.csv", names, _line(names))
    with pytest.raises(Exception, match=f"{SchemaMismatch.__name__}.*qty"):
        delivered_lines(spark, scratch).collect()


def test_studies_read_csv_folders(spark, sf0001, scratch):
    """The same monthly revenue from CSV files as from the typed table."""
    import pyarrow as pa

    rows = read_scans(spark, sf0001).toArrow()
    texts = []
    for name, column in zip(rows.column_names, rows.columns):
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            texts.append(['"' + v.replace('"', '""') + '"' if v is not None else "NA" for v in column.to_pylist()])
        elif pa.types.is_timestamp(column.type):
            texts.append([v.isoformat() for v in column.to_pylist()])
        else:
            texts.append(["NA" if v is None else repr(v) for v in column.to_pylist()])
    lines = [",".join(values) for values in zip(*texts)]
    _write(os.path.join(scratch, "cereal_scans.csv"), "a.csv", rows.column_names, *lines[: len(lines) // 2])
    _write(os.path.join(scratch, "cereal_scans.csv"), "b.csv", rows.column_names, *lines[len(lines) // 2 :])
    spark.read.parquet(f"{sf0001}/product_catalog.parquet").write.parquet(f"{scratch}/product_catalog.parquet")
    got, want = (dict(rows_of(jobs.monthly_sales(spark, d))) for d in (scratch, sf0001))
    assert got == pytest.approx(want, rel=1e-12)
