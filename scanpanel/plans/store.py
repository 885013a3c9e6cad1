"""The stored panel: full loads, delivery merges and report refreshes.

Layout under one root folder:

    panel/        rows partitioned by version and month, each version written once
    current/      numbered lists of the versions that hold each month; the last one counts
    quarantine/   rejected rows with their reason, partitioned by load_id
    lines/        delivered CSV lines that are no scan rows, partitioned by load_id
    staging/      parsed deliveries, and refreshed reports waiting to replace their partitions

Restart safety.  Loads and merges write their months as a new version beside
the stored ones and then publish a new list in one rename, so a stop at any
point leaves the panel as it was and the load can simply run again.  Merging
the same delivery again changes nothing, because the pick of the current row
is a total order.  Quarantine rows go to their load's own partition, so
re-running a load replaces its rows instead of repeating them and never
touches other loads, even those that run at the same time.  Replaced versions stay
on disk for readers that still use them.

Cost of a merge.  A month may have several versions, none of which shares a
key with another, so reading the panel needs no merging.  A delivery is
written once; only stored versions with rows of its stores in its months are
read and rewritten, and a merge that another one overtook keeps what it wrote
unless the other brought rows of its stores.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanpanel.plans.panel import KEY, good_rows, normalize_labels, pick_current, pick_current_by_month, with_reason
from scanpanel.sources.scans import SCAN_SCHEMA

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("store", T.LongType()), T.StructField("month", T.IntegerType()),
    T.StructField("upc", T.StringType()), T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()), T.StructField("load_id", T.StringType()),
])

#: A month with this many versions is rewritten as one by the next merge, so that files stay few.
MOST_VERSIONS = 50


class PanelChanged(RuntimeError):
    """Another writer published the panel first."""


class PanelStore:
    """Paths and read/write steps of one stored panel."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def panel_path(self) -> str:
        return f"{self.root}/panel"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    def staging_path(self) -> str:
        return f"{self.root}/staging/{uuid.uuid4().hex}"

    # ---- reading ------------------------------------------------------------

    def panel(self) -> DataFrame:
        return self.panel_months(None)

    def quarantine(self) -> DataFrame:
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self.quarantine_path)

    def panel_months(self, months: Sequence[int] | None, versions: dict[int, list[str]] | None = None) -> DataFrame:
        """Stored rows of some months (None: all), as of now or of a snapshot; only their folders are read."""
        versions = self.versions() if versions is None else versions
        return self._rows({m: v for m, v in versions.items() if months is None or m in months}).select(*SCAN_SCHEMA.names)

    def _rows(self, versions: dict[int, list[str]]) -> DataFrame:
        """Rows of these months' versions, with their version."""
        schema = T.StructType([*SCAN_SCHEMA.fields, T.StructField("version", T.StringType())])
        paths = [f"{self.panel_path}/version={v}/month={m}" for m, listed in versions.items() for v in listed]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.panel_path).parquet(*paths)

    def _sharing(self, delivered: dict[int, list[str]], versions: dict[int, list[str]]) -> dict[int, list[str]]:
        """The listed versions that a merge has to rewrite: those with rows of a delivered store and month."""
        stored = {m: versions[m] for m in delivered if m in versions}
        if not stored:
            return {}
        stores = self._rows({m: delivered[m] for m in stored}).select("month", "store").distinct()
        held = self._rows(stored).select("version", "month", "store").distinct()
        found: dict[int, list[str]] = {m: v for m, v in stored.items() if len(v) >= MOST_VERSIONS}
        for month, version in held.join(stores, ["month", "store"], "left_semi").select("month", "version").distinct().sort("month", "version").collect():
            if len(stored[month]) < MOST_VERSIONS:
                found.setdefault(month, []).append(version)
        return found

    def _listed(self, folder: str) -> list[str]:
        """Names in a folder of the store, in order; none if it does not exist."""
        fs, path = self._located(folder)
        return sorted(f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else []

    def _located(self, path: str):
        located = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return located.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), located

    def _lists(self) -> list[str]:
        return [name for name in self._listed(f"{self.root}/current") if name.endswith(".json")]

    def versions(self) -> dict[int, list[str]]:
        """The versions that hold each stored month."""
        return self.snapshot()[1]

    def snapshot(self) -> tuple[int, dict[int, list[str]]]:
        """Number of the list that counts now (-1: none yet), and the versions in it."""
        lists = self._lists()
        if not lists:
            return -1, {}
        text = self.spark.read.text(f"{self.root}/current/{lists[-1]}", wholetext=True).first()[0]
        # Older lists name one version a month.
        versions = {int(month): [v] if isinstance(v, str) else v for month, v in json.loads(text).items()}
        return int(lists[-1].removesuffix(".json")), versions

    # ---- writing ------------------------------------------------------------

    def write_quarantine(self, rejected: DataFrame, load_id: str) -> None:
        rows = rejected.select("store", "month", "upc", "loaded_at", "reason")
        rows.write.mode("overwrite").parquet(f"{self.quarantine_path}/load_id={load_id}")

    def write_rejected_lines(self, lines: DataFrame, load_id: str) -> None:
        lines.write.mode("overwrite").parquet(f"{self.root}/lines/load_id={load_id}")

    def rejected_lines(self) -> DataFrame:
        return self.spark.read.schema("file string, line string, problem string, load_id string").parquet(f"{self.root}/lines")

    def write_full(self, current: DataFrame) -> None:
        """Make these rows, clustered by month, the whole panel."""
        number, _ = self.snapshot()
        self._publish(number, self._write_version(current))

    def replace_months(self, rows: DataFrame, snapshot: tuple[int, dict[int, list[str]]], emptied: Sequence[int] = ()) -> None:
        """Replace the months present in rows, which were made from a snapshot; all others stay as they are.

        Months in emptied leave the panel unless rows has some for them.

        Raises PanelChanged if the panel is no longer what the snapshot says.
        """
        number, versions = snapshot
        # The hint lets Spark split a large month and join small ones.
        written = self._write_version(rows.hint("rebalance", "month"))
        self._publish(number, {m: v for m, v in versions.items() if m not in emptied} | written)

    def merge(self, current: DataFrame) -> list[int]:
        """Upsert a delivery's current rows, clustered by month; returns the months it touched."""
        delivered = self._write_version(current)
        merged_with, merged = {}, {}
        while delivered:
            number, versions = self.snapshot()
            sharing = self._sharing(delivered, versions)
            if sharing != merged_with:
                rows = self._rows(sharing).unionByName(self._rows({m: delivered[m] for m in sharing}))
                merged_with, merged = sharing, self._write_version(pick_current_by_month(rows.select(*SCAN_SCHEMA.names))) if sharing else {}
            added = {m: [v for v in versions.get(m, []) if v not in sharing.get(m, [])] + merged.get(m, delivered[m]) for m in delivered}
            try:
                self._publish(number, versions | added)
                break
            except PanelChanged:
                # Another delivery was merged in the meantime: put this one beside it, or merge it with its rows.
                continue
        return sorted(delivered)

    def _write_version(self, rows: DataFrame) -> dict[int, list[str]]:
        """Write rows beside the stored ones; returns the months written with their version.

        Rows should come clustered by month, so that a task writes few files.
        """
        version = f"v{uuid.uuid4().hex}"
        folder = f"{self.panel_path}/version={version}"
        rows.select(*SCAN_SCHEMA.names).write.partitionBy("month").parquet(folder)
        return {int(name.removeprefix("month=")): [version] for name in self._listed(folder) if name.startswith("month=")}

    def _publish(self, read: int, versions: dict[int, list[str]]) -> None:
        """Put the list after the one that was read in place in one step; fails if another writer did so first."""
        fs, draft = self._located(f"{self.root}/current/{uuid.uuid4().hex}.draft")
        out = fs.create(draft, False)
        try:
            out.write(bytearray(json.dumps(versions).encode()))
        finally:
            out.close()
        _, target = self._located(f"{self.root}/current/{read + 1:012d}.json")
        if fs.exists(target) or not fs.rename(draft, target):
            raise PanelChanged(f"another load changed the panel under {self.root}; run this one again")


def load_id_of(*parts: str) -> str:
    """A stable identifier of a load from its inputs, so a re-run reuses it."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def delivery_id(spark: SparkSession, kind: str, path: str) -> str:
    """A load's identifier from the files at path: the same for a re-run, another once they have changed."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return load_id_of(kind, path, str(fs.getFileStatus(located).getModificationTime()), str(fs.getContentSummary(located).getLength()))


def full_load(store: PanelStore, scans: DataFrame, catalog: DataFrame, load_id: str) -> DataFrame:
    """Validate, quarantine and write the whole current panel; returns the stored panel."""
    checked = with_reason(scans, catalog)
    store.write_quarantine(checked.where(F.col("reason").isNotNull()), load_id)
    good = normalize_labels(checked.where(F.col("reason").isNull()).drop("reason"))
    store.write_full(pick_current_by_month(good))
    return store.panel()


def merge_delivery(store: PanelStore, delivery: DataFrame, catalog: DataFrame, load_id: str) -> list[int]:
    """Upsert one delivery into the stored panel; returns the months it touched.

    Only months with a good delivered row change.  Several deliveries can be
    merged at the same time.
    """
    checked = with_reason(delivery, catalog)
    store.write_quarantine(checked.where(F.col("reason").isNotNull()), load_id)
    return store.merge(pick_current_by_month(normalize_labels(checked.where(F.col("reason").isNull()).drop("reason"))))


def withdraw_rows(store: PanelStore, withdrawn: Column, remaining: DataFrame, catalog: DataFrame) -> list[int]:
    """Take the stored rows that meet a condition out of the panel; returns the months that changed.

    Each withdrawn row gives way to the current one among the remaining
    delivered rows of its key, if there is any.  Only those keys are picked
    anew and only their months are rewritten; withdrawing twice changes nothing.
    """
    while True:
        snapshot = store.snapshot()
        gone = store.panel_months(None, snapshot[1]).where(withdrawn).select(*KEY)
        touched = sorted(r[0] for r in gone.select("month").distinct().collect())
        if not touched:
            return []
        gone = store.panel_months(touched, snapshot[1]).where(withdrawn).select(*KEY)
        candidates = remaining.where(F.col("month").isin(touched)).join(gone, KEY, "left_semi").select(*SCAN_SCHEMA.names)
        replacing = pick_current(normalize_labels(good_rows(candidates, catalog)))
        kept = store.panel_months(touched, snapshot[1]).where(~F.coalesce(withdrawn, F.lit(False)))
        try:
            store.replace_months(kept.unionByName(replacing), snapshot, emptied=touched)
            return touched
        except PanelChanged:
            continue


def every_month(report: DataFrame, months: list[int]) -> DataFrame:
    """The report with an otherwise NULL row for each month that has none.

    Written over the stored months, it also clears those that a delivery has
    emptied; readers of the report leave the NULL rows out.
    """
    wanted = report.sparkSession.createDataFrame([(m,) for m in months], "month int")
    return wanted.join(report, "month", "left").select(report.columns)


def run_root(base: str, *names: str) -> str:
    return os.path.join(base, *names)
