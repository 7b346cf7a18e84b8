"""Streaming aggregation of sales turnover by accounting number and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from fleetloom.sales.facts import clean_sales, with_station_number
from fleetloom.sales.schema import additive_measures
from fleetloom.stations.mapping import number_timelines
from fleetloom.stations.schema import ERP_NUMBER, VENDOR_ID
from fleetloom.storage.snapshot import BatchId, SnapshotTable
from fleetloom.storage.workspace import intermediates, materialized
from fleetloom.streaming.runner import StreamConfig, for_each_new_batch

GROUP = ["month_start", ERP_NUMBER]


def maintain_turnover(
    sales: DataFrame,
    stations: DataFrame,
    totals: SnapshotTable,
    seen_ids: SnapshotTable,
    config: StreamConfig,
) -> None:
    """Maintain sales totals by month of sale and the station's accounting number as of the sale date.

    ``seen_ids`` stores every ``sale_id``, so duplicates are detected however late they arrive. It is committed before
    ``totals``; a batch that fails between the two commits is retried against the previous version of ``seen_ids``.
    """
    measures = additive_measures("turnover_cents")

    def sum_measures(df: DataFrame) -> DataFrame:
        return df.groupBy(*GROUP).agg(*(F.sum(name).alias(name) for name in measures))

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with intermediates() as materialize:
            new_sales, is_retry = materialize(
                clean_sales(batch_df), "batch_sales"
            ), seen_ids.holds(batch)
            if version := seen_ids.latest_version() - is_retry:
                duplicate_ids = seen_ids.read(version).join(
                    new_sales, "sale_id", "left_semi"
                )
                new_sales = materialize(
                    new_sales.join(duplicate_ids, "sale_id", "left_anti"), "new_sales"
                )
            if not is_retry:
                seen_ids.append(new_sales.select("sale_id"), batch)
            enriched = with_station_number(
                new_sales, timelines.join(new_sales, VENDOR_ID, "left_semi")
            )
            month = trunc(col("sold_at").cast("date"), "month")
            deltas = materialize(
                sum_measures(enriched.withColumns({"month_start": month, **measures})),
                "batch_totals",
            )
            totals.upsert(
                deltas,
                GROUP,
                lambda existing: sum_measures(existing.unionByName(deltas)),
                batch,
            )

    with materialized(number_timelines(stations), "station_numbers") as timelines:
        for_each_new_batch(sales.writeStream, totals, config, process_batch)
