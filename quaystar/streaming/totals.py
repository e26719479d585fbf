"""Streaming aggregations. They accept arbitrarily late data, so state is kept without a watermark.

Each micro-batch is aggregated first, so heavily duplicated voyages are combined map-side. Only the keys
updated by the batch are passed downstream, and only their result rows are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.execution import run_concurrently, stage
from quaystar.functions.text import fold
from quaystar.jobs import DataLocation, job
from quaystar.model.feeds import VOYAGE_FEED
from quaystar.model.operational import VOYAGE_FK, CONTAINERS, FEES, VOYAGES
from quaystar.model.spec import Table, TableReader
from quaystar.operators.relational import aggregate, project
from quaystar.operators.validation import parse_records, get_valid_records
from quaystar.site import Site
from quaystar.sources.keyed import KeyedTable
from quaystar.sources.store import Transaction
from quaystar.streaming.runner import Stream, maintain_table

# A record is late if it is delivered more than this many days after its voyage arrived.
LATE_AFTER_DAYS = 28

DAILY_ARRIVALS = KeyedTable(
    Table(
        "daily_arrivals",
        {
            "data_chegada": "date",
            "pais": "string",
            "voyages": "bigint",
            "containers": "bigint",
            "revenue_eur": "decimal(22,2)",
        },
    ),
    key=("data_chegada", "pais"),
)

DELIVERY_MONITOR = KeyedTable(
    Table(
        "delivery_monitor",
        {
            "received_on": "date",
            **dict.fromkeys(
                ("records", "rejected", "repeated", "accepted", "late"), "bigint"
            ),
            "max_delay_days": "int",
        },
    ),
    key=("received_on",),
)

VOYAGE_TOTALS = KeyedTable(
    Table(
        "voyage_totals",
        {
            "idviagem": "bigint",
            "num_contentores": "bigint",
            "fee_rows": "bigint",
            "peso_total_contentores_kg": "decimal(22,3)",
            "receita_taxas_eur": "decimal(22,2)",
        },
    ),
    key=("idviagem",),
)

SEEN_CONTAINERS = KeyedTable(
    Table("seen_containers", {"idviagem": "bigint", "run": "bigint", "ids": "bigint"}),
    key=("idviagem", "run"),
)


def _stamped(df: DataFrame) -> DataFrame:
    """Add a ``batch`` timestamp column. In a stream, the current timestamp is constant within a micro-batch."""
    return df.withColumn("batch", F.current_timestamp())


def _first_seen_in_this_batch() -> Column:
    """Return an aggregate over the ``batch`` column that is true for keys not seen in any earlier micro-batch."""
    return F.min("batch") == F.max("batch")


def daily_arrivals() -> Stream:
    """Build a stream that adds each voyage to its daily totals when its first valid record is received."""

    def get_new_voyages(read: TableReader) -> DataFrame:
        record = F.struct(
            "datachegada",
            fold("pais_origem").alias("pais"),
            "numerocontentores",
            "taxa",
        )
        voyages_df = aggregate(
            get_valid_records(_stamped(read(VOYAGE_FEED)), VOYAGE_FEED),
            "idviagem",
            first=F.min_by(record, "record_no"),
            is_new=_first_seen_in_this_batch(),
        )
        return voyages_df.where("is_new").select("first.*")

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        daily_df = aggregate(
            batch_df,
            F.col("datachegada").alias("data_chegada"),
            "pais",
            voyages=F.count("*"),
            containers=F.sum("numerocontentores"),
            revenue_eur=F.sum("taxa"),
        )
        DAILY_ARRIVALS.accumulate(txn, daily_df)

    return Stream(
        "daily_arrivals",
        [VOYAGE_FEED],
        get_new_voyages,
        write_batch,
        order="record_no",
        output_mode="update",
    )


def delivery_monitor() -> Stream:
    """Build a stream that tracks daily record counts and each voyage's first record in a single aggregation."""

    def aggregate_feed(read: TableReader) -> DataFrame:
        """Return running counts for each delivery day in the micro-batch, and the first record of each new voyage."""
        records_df = project(
            parse_records(_stamped(read(VOYAGE_FEED)), VOYAGE_FEED),
            "record_no",
            "received_on",
            "batch",
            "sound",
            day="received_on",
            voyage=F.when(F.col("sound"), F.col("idviagem")),
            delay=F.datediff("received_on", "datachegada"),
        )
        grouped_df = records_df.groupingSets(
            [["day"], ["voyage"]], "day", "voyage"
        ).agg(
            F.count("*").alias("records"),
            F.count_if(~F.col("sound")).alias("rejected"),
            F.min_by("received_on", "record_no").alias("received_on"),
            F.min_by("delay", "record_no").alias("delay"),
            _first_seen_in_this_batch().alias("is_new"),
        )
        return grouped_df.where("day IS NOT NULL OR (voyage IS NOT NULL AND is_new)")

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        daily_df = aggregate(
            batch_df,
            "received_on",
            records="max(records) FILTER (WHERE day IS NOT NULL)",
            rejected="max(rejected) FILTER (WHERE day IS NOT NULL)",
            accepted=F.count("voyage"),
            late=f"count(voyage) FILTER (WHERE delay > {LATE_AFTER_DAYS})",
            max_delay_days="max(delay) FILTER (WHERE voyage IS NOT NULL)",
        )
        stored_df = DELIVERY_MONITOR.read(txn)
        totals_df = DELIVERY_MONITOR.carry_over(
            stored_df, daily_df, summed=["accepted", "late"], highest=["max_delay_days"]
        )
        DELIVERY_MONITOR.upsert(
            txn,
            totals_df.withColumn("repeated", F.expr("records - rejected - accepted")),
        )

    return Stream(
        "delivery_monitor",
        [VOYAGE_FEED],
        aggregate_feed,
        write_batch,
        order="record_no",
        output_mode="update",
    )


def voyage_totals(voyages_df: DataFrame) -> Stream:
    """Build a stream that aggregates container and fee bookings for the voyages in ``voyages_df``.

    To count distinct containers, each voyage's container IDs are stored as bitmaps of 64 consecutive IDs. The bitmaps
    are kept in a table rather than in streaming state, so their number of partitions is not fixed.
    """

    def read_bookings(read: TableReader) -> DataFrame:
        fees_df = read(FEES).withColumn("is_fee", F.lit(True))
        return read(CONTAINERS).unionByName(fees_df, allowMissingColumns=True)

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        sums = {
            "fee_rows": "int(is_fee)",
            "peso_total_contentores_kg": "pesocontentor",
            "receita_taxas_eur": "valor",
        }
        bitmaps_df = aggregate(
            batch_df,
            F.col(VOYAGE_FK.column).alias(VOYAGES.key),
            F.expr("coalesce(shiftright(idcontentor, 6), 0) AS run"),
            ids="bit_or(coalesce(shiftleft(1L, int(idcontentor & 63)), 0))",
            **{name: f"sum({expr})" for name, expr in sums.items()},
        )
        bitmaps_df = stage(
            bitmaps_df.join(voyages_df, VOYAGES.key, "left_semi"), "booked-runs"
        ).rows
        seen_df = SEEN_CONTAINERS.read(txn, needed_for=bitmaps_df).withColumnRenamed(
            "ids", "seen"
        )
        joined_df = bitmaps_df.join(seen_df, list(SEEN_CONTAINERS.key), "left").fillna(
            {"seen": 0}
        )
        merged_df = project(
            joined_df,
            *SEEN_CONTAINERS.key,
            *sums,
            ids="ids | seen",
            new="bit_count(ids & ~seen)",
        )
        merged_df = stage(merged_df, "merged-runs").rows
        aggs = {"num_contentores": "sum(new)"} | {
            name: f"coalesce(sum({name}), 0)" for name in sums
        }
        stored_df = VOYAGE_TOTALS.read(txn, needed_for=merged_df)
        totals_df = VOYAGE_TOTALS.carry_over(
            stored_df, aggregate(merged_df, VOYAGES.key, **aggs), summed=list(aggs)
        )
        run_concurrently(
            txn.spark,
            lambda: SEEN_CONTAINERS.upsert(txn, merged_df.where("new > 0")),
            lambda: VOYAGE_TOTALS.upsert(txn, totals_df),
        )

    return Stream("voyage_totals", [CONTAINERS, FEES], read_bookings, write_batch)


@job
def stream_daily_arrivals(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Maintain voyage, container and revenue totals by arrival day and origin country, counting each voyage once."""
    return maintain_table(Site(spark, place), daily_arrivals(), DAILY_ARRIVALS)


@job
def stream_delivery_monitor(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Maintain counts of rejected, duplicate, accepted and late records for each delivery of the voyage feed."""
    return maintain_table(Site(spark, place), delivery_monitor(), DELIVERY_MONITOR)


@job
def stream_voyage_totals(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Maintain each voyage's distinct container count, fee row count, weight and revenue as bookings arrive."""
    ctx = Site(spark, place)
    return maintain_table(ctx, voyage_totals(ctx.source(VOYAGES)), VOYAGE_TOTALS)
