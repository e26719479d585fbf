"""Roll back a bad voyage feed delivery, whose facts first-write-wins loading would otherwise keep permanently."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.execution import run_concurrently, stage
from quaystar.functions.text import fold
from quaystar.jobs import DataLocation, job
from quaystar.model.feeds import VOYAGE_FEED
from quaystar.model.spec import Table
from quaystar.model.star import DIMENSIONS, FACT
from quaystar.operators.dimensions import get_referenced_ids
from quaystar.operators.relational import aggregate, empty_dataframe, project, union_all
from quaystar.plans.loading import feed
from quaystar.plans.loading.common import append_validated_facts, denormalize_facts
from quaystar.plans.loading.enrichment import ENRICHED, STAMPS
from quaystar.plans.loading.minted import is_feed_allocated
from quaystar.plans.loading.restate import RESTATED_AT
from quaystar.plans.staging.feeds import ParsedFeed, parse_feed
from quaystar.settings import DEFAULT_RULES, Rules
from quaystar.site import Site
from quaystar.sources.warehouse import STORED_FACT, StarTransaction, Warehouse

WITHDRAWN_FACTS_TABLE = "withdrawn_facts"


def withdraw(
    warehouse: Warehouse,
    parsed_feed: ParsedFeed,
    delivery_date: date,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Roll back the delivery for ``delivery_date`` in one commit. ``parsed_feed`` must contain the full feed.

    Each fact the delivery inserted is rebuilt from the voyage's first valid record in another delivery, preserving
    its sea report, or deleted if there is none. The old rows are archived in ``withdrawn_facts``. Dimension members
    and dates added by the feed are removed if no fact still references them. Later loads skip the delivery, and
    withdrawing it again is a no-op.
    """
    if delivery_date.isoformat() in warehouse.notes.get(
        feed.WITHDRAWN_DELIVERIES_TABLE, []
    ):
        return
    with warehouse.change() as txn:
        txn.notes.setdefault(feed.WITHDRAWN_DELIVERIES_TABLE, []).append(
            delivery_date.isoformat()
        )
        txn.notes[RESTATED_AT] = txn.version
        is_withdrawn = F.col("delivered_on").eqNullSafe(delivery_date)
        withdrawn_facts = txn.append(
            WITHDRAWN_FACTS_TABLE, txn.facts_with_lineage().where(is_withdrawn)
        ).rows
        replacements = feed.first_active_records(
            parsed_feed.sound.join(withdrawn_facts, FACT.key, "left_semi"), txn
        )
        voyages = stage(
            replacements.join(
                withdrawn_facts.select(FACT.key, *ENRICHED, *STAMPS), FACT.key
            ),
            "rebuilt-voyages",
        ).rows
        run_concurrently(
            txn.spark,
            lambda: txn.update_facts(
                withdrawn_facts, lambda facts: facts.where(~is_withdrawn)
            ),
            lambda: feed.add_dimensions(txn, voyages, rules),
        )
        append_validated_facts(
            txn, feed.as_facts(voyages, txn.table), feed.SOURCE, given=()
        )
        run_concurrently(
            txn.spark,
            *[
                partial(_remove_unreferenced_members, txn, dimension)
                for dimension in DIMENSIONS
            ],
        )


def _remove_unreferenced_members(change: StarTransaction, dimension: Table) -> None:
    members = change.table(dimension)
    is_from_feed = is_feed_allocated(change, dimension, dimension.key)
    referenced_ids = union_all(
        get_referenced_ids(change.table(FACT), fk)
        for fk in FACT.links
        if fk.parent is dimension
    )
    referenced_members = members.where(is_from_feed).join(
        referenced_ids, dimension.key, "left_semi"
    )
    change.replace(
        dimension.name, members.where(~is_from_feed).unionByName(referenced_members)
    )


def _default_delivery_date(warehouse: Warehouse) -> date | None:
    """Return the last withdrawn delivery date or, if there is none, the one with the most facts (earliest on ties)."""
    if withdrawn_dates := warehouse.notes.get(feed.WITHDRAWN_DELIVERIES_TABLE):
        return date.fromisoformat(withdrawn_dates[-1])
    delivered_facts = warehouse.facts_with_lineage().where("delivered_on IS NOT NULL")
    largest_delivery = (
        aggregate(delivered_facts, "delivered_on", facts="count(*)")
        .orderBy(F.desc("facts"), "delivered_on")
        .first()
    )
    return largest_delivery.delivered_on if largest_delivery else None


@job
def withdraw_delivery(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Load the voyage feed, withdraw one delivery, and return the feed's facts labelled kept, replaced or deleted.

    The ``delivery`` setting selects the date. By default the largest delivery is withdrawn, and a rerun does not
    withdraw another.
    """
    ctx = Site(spark, place)
    parsed_feed = parse_feed(ctx.feed(VOYAGE_FEED), VOYAGE_FEED)
    warehouse = ctx.warehouse()
    with warehouse.change() as txn:
        feed.insert_parsed_feed(txn, parsed_feed, ctx.settings)
    withdrawn_facts = empty_dataframe(spark, STORED_FACT.schema)
    if delivery_date := ctx.settings.delivery or _default_delivery_date(warehouse):
        withdraw(warehouse, parsed_feed, delivery_date, ctx.settings)
        withdrawn_facts = warehouse.read(WITHDRAWN_FACTS_TABLE).where(
            F.col("delivered_on") == delivery_date
        )
    facts = denormalize_facts(
        warehouse.facts_with_lineage().where(F.col("source") == feed.SOURCE),
        warehouse.table,
    )
    return project(
        facts.join(
            project(withdrawn_facts, FACT.key, withdrawn="true"), FACT.key, "full"
        ),
        FACT.key,
        action="CASE WHEN withdrawn IS NULL THEN 'kept' WHEN source IS NULL THEN 'deleted' ELSE 'replaced' END",
        record_no="from_record_no",
        **{
            name: fold(name)
            for name in ("barco_nome", "condutor_nome", "origem_cidade")
        },
        **{
            name: name
            for name in ("data_partida", "data_chegada", *feed.reported_measures())
        },
    )
