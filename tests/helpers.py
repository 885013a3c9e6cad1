"""Builders of small scan tables for tests."""

from __future__ import annotations

import datetime as dt

from scanpanel.sources.scans import CATALOG_SCHEMA, SCAN_SCHEMA


def scan_row(store=1, month=1, upc="000000000017", loaded_at=dt.datetime(2017, 2, 5), **values):
    row = {f.name: None for f in SCAN_SCHEMA.fields}
    row.update(store=store, month=month, upc=upc, loaded_at=loaded_at, brandname="Brand A",
               manufacturername="Firm A", kids=0, qty=10.0, quant_mon=3.0, price_mon=5.0)
    row.update(values)
    return row


def scans_frame(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in SCAN_SCHEMA.fields) for r in rows], SCAN_SCHEMA)


def catalog_frame(spark, upcs=("000000000017", "000000000024", "000000000031")):
    rows = [(u, "Brand A", "Firm A", 0, 10.0, 300.0, 1, None) for u in upcs]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def rows_of(df, *cols):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
