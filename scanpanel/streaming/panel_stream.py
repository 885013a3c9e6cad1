"""Continuous maintenance of the current panel from a stream of scan rows.

Scan files arriving in a folder are read as a Structured Streaming file
source.  Each micro-batch is validated, its bad rows go to the quarantine
(the batch's own partition), and its good rows are upserted into the stored
panel: only the months the batch touches are read, merged with the
batch's best rows and rewritten.  Late rows, however late, simply touch
their own month again; no watermark drops them, because the panel state is
the stored table itself rather than a bounded in-memory state.

Progress lives in the checkpoint: after a stop the query resumes with the
first unfinished batch.  A batch that ran partly is run again in full, and
since its quarantine rows replace those of the first try and the merge is
idempotent, nothing is lost or counted twice.

``monthly_sales`` runs the same upsert and then recomputes total revenue of
the touched months into a report table partitioned by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanpanel.plans.market import monthly_sales
from scanpanel.plans.panel import servings_panel
from scanpanel.plans.store import PanelStore, every_month, load_id_of, merge_delivery
from scanpanel.sources.scans import SCAN_SCHEMA, check_schema, nan_as_null


def scan_stream(spark: SparkSession, folder: str, glob: str = "cereal_scans*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Scan rows arriving in a folder, with the declared schema.

    Whatever matches the name counts: single Parquet files, and tables stored
    as folders of part files.
    """
    reader = spark.readStream.schema(SCAN_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return nan_as_null(reader.parquet(f"{folder.rstrip('/')}/{glob}"))


def check_stream_schema(spark: SparkSession, path: str) -> None:
    check_schema(spark.read.parquet(path).schema, SCAN_SCHEMA, "cereal_scans")


def _upsert_batch(store: PanelStore, catalog: DataFrame, batch: DataFrame, batch_id: int, checkpoint: str) -> list[int]:
    # Batch numbers start anew with every checkpoint, so its path tells two streams apart.
    return merge_delivery(store, batch, catalog, load_id=f"{load_id_of('stream', checkpoint)}-{batch_id:08d}")


def maintain_panel(stream: DataFrame, catalog: DataFrame, store: PanelStore, checkpoint: str,
                   available_now: bool = True, query_name: str | None = None):
    """Start the upsert query; returns the StreamingQuery."""
    catalog = catalog.select("upc")

    def each(batch: DataFrame, batch_id: int) -> None:
        _upsert_batch(store, catalog, batch, batch_id, checkpoint)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def maintain_monthly_sales(stream: DataFrame, catalog: DataFrame, store: PanelStore, sales_path: str,
                           checkpoint: str, available_now: bool = True):
    """Upsert the panel and refresh monthly revenue of the touched months."""
    catalog = catalog.select("upc")
    spark = stream.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        touched = _upsert_batch(store, catalog, batch, batch_id, checkpoint)
        months = [m for m in touched if m > 0]
        if not months:
            return
        fresh = monthly_sales(servings_panel(store.panel_months(months)))
        staging = store.staging_path()
        every_month(fresh, months).write.mode("overwrite").parquet(staging)
        spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("month").parquet(sales_path)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_sales(spark: SparkSession, sales_path: str) -> DataFrame:
    return spark.read.schema("sales double, month int").parquet(sales_path).select("month", "sales") \
        .where(F.col("sales").isNotNull())
