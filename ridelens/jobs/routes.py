"""Batch jobs that maintain the route catalog and the tables and topics derived from the changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.concurrency import run_concurrently
from ridelens.messages.records import encode_routes
from ridelens.operators.picks import union_all
from ridelens.routes import catalog, changelog
from ridelens.schemas import ROUTE, ROUTE_LOG, ROUTE_REQUESTS
from ridelens.sources.files import AtomicFolder, ParquetSource
from ridelens.sources.inputs import read_table
from ridelens.sources.route_table import route_table
from ridelens.sources.tables import AppendTable, save_snapshot
from ridelens.sources.topics import open_topic
from ridelens.workspace import materialize


def route_catalog_service(
    spark: SparkSession,
    *,
    route_catalog: str,
    route_requests: str,
    output: str,
    routes_topic: str | None = None,
    changes_topic: str | None = None,
) -> DataFrame:
    """Apply pending requests to the stored route table, publish the saved routes, and return the table.

    The table is seeded from ``route_catalog``. Saved routes are published to ``routes_topic``, which defaults to
    a directory under ``output``. Updates that change a route are also published to ``changes_topic``, if set.

    Request outcomes are first recorded in a write-ahead journal, from which all other outputs are written.
    Each run starts by completing the last journal entry, so requests take effect exactly once even after
    an interruption. An out-of-order request is still applied, unless a later request has already saved the
    same route, in which case it is rejected as ``superseded``. Requests can only reference routes in
    ``route_catalog``, so the result does not depend on how requests are batched across runs.
    """
    routes = route_table(spark, output)
    if routes.is_new():
        routes.replace(
            read_table(spark, route_catalog, ROUTE).withColumn("last_seq", F.lit(None)),
            "initial",
        )
    journal = AtomicFolder(spark, f"{output}/journal")
    resolved_routes_topic = routes_topic or f"{output}/topics/{catalog.ROUTES_TOPIC}"

    def apply_entry(entry: str) -> DataFrame:
        outcomes = spark.read.parquet(journal.child(entry))
        if not routes.has(entry):
            _write_rejects(catalog.rejected_requests(outcomes), output, entry)
            _publish_in_order(
                catalog.accepted_requests(outcomes), resolved_routes_topic, entry
            )
            if changes_topic:
                _publish_in_order(
                    catalog.effective_updates(outcomes), changes_topic, entry
                )
            routes.upsert(catalog.saved_routes(outcomes), entry)
        return outcomes

    pending_requests = read_table(spark, route_requests, ROUTE_REQUESTS)
    first_created_id = None
    last_entry = next(journal.names_backwards("[0-9]*"), None)
    if last_entry:
        processed = ParquetSource(
            spark,
            journal.path,
            apply_entry(last_entry).select("seq", "outcome", "id").schema,
        ).read()
        pending_requests = pending_requests.join(processed, "seq", "anti")
        first_created_id = (
            processed.filter(F.col("outcome") == catalog.CREATED)
            .agg(F.min("id"))
            .first()[0]
        )
    if not pending_requests.isEmpty():
        entry = f"{int(last_entry or 0) + 1:010d}"
        journal.add(
            entry,
            catalog.classify_requests(
                routes.read(), pending_requests, first_created_id
            ),
        )
        apply_entry(entry)
    return routes.read()


def add_routes(
    spark: SparkSession,
    *,
    route_catalog: str,
    route_requests: str,
    output: str,
    run_id: str,
) -> DataFrame:
    """Write a catalog snapshot with all add requests applied, and return each request with its assigned id."""
    routes = read_table(spark, route_catalog, ROUTE)
    add_requests = read_table(spark, route_requests, ROUTE_REQUESTS).filter(
        F.col("verb") == catalog.ADD
    )
    outcomes = materialize(
        catalog.classify_requests(routes, add_requests).select(
            "seq", "outcome", *ROUTE.names
        )
    )
    save_snapshot(
        catalog.upsert_routes(routes, catalog.saved_routes(outcomes)),
        f"{output}/routes",
        run_id,
    )
    return outcomes


def update_routes(
    spark: SparkSession,
    *,
    route_catalog: str,
    route_requests: str,
    output: str,
    run_id: str,
) -> DataFrame:
    """Write an updated catalog snapshot, record updates to unknown ids as rejects, and return the outcome per id."""
    routes = read_table(spark, route_catalog, ROUTE)
    requests = read_table(spark, route_requests, ROUTE_REQUESTS)
    outcomes = materialize(catalog.summarize_updates(routes, requests))
    changed_routes = outcomes.filter(F.col("outcome") == "changed").withColumnRenamed(
        "path_id", "id"
    )
    run_concurrently(
        spark,
        lambda: save_snapshot(
            catalog.upsert_routes(routes, changed_routes), f"{output}/routes", run_id
        ),
        lambda: _write_rejects(
            catalog.updates_of_unknown_ids(routes, requests), output, run_id
        ),
    )
    return outcomes


def route_edit_messages(
    spark: SparkSession,
    *,
    route_catalog: str,
    route_requests: str,
    output: str,
    run_id: str,
) -> DataFrame:
    """Publish accepted requests to the routes topic and effective updates to the changes topic, and return both."""
    routes = read_table(spark, route_catalog, ROUTE)
    requests = read_table(spark, route_requests, ROUTE_REQUESTS)
    accepted = materialize(
        catalog.accepted_requests(catalog.classify_requests(routes, requests))
    )
    by_topic = {
        catalog.ROUTES_TOPIC: accepted,
        catalog.CHANGES_TOPIC: materialize(catalog.effective_updates(accepted)),
    }
    for name, edits in by_topic.items():
        _publish_in_order(edits, f"{output}/{name}", run_id)
    return union_all(
        edits.select(
            F.lit(name).alias("topic"),
            "seq",
            F.col("id").cast("string").alias("msg_key"),
            *ROUTE.names,
        )
        for name, edits in by_topic.items()
    )


def route_change_feed(
    spark: SparkSession, *, route_log: str, output: str, run_id: str
) -> DataFrame:
    """Publish the post-image of each update that changes a route to the ``output`` topic, and return the updates."""
    feed = materialize(
        changelog.route_change_feed(read_table(spark, route_log, ROUTE_LOG))
    )
    _publish_in_order(feed, output, run_id)
    return feed


def route_versions(
    spark: SparkSession, *, route_log: str, output: str, run_id: str
) -> DataFrame:
    """Write and return the route history table (SCD Type 2), with the validity interval of each version."""
    return save_snapshot(
        changelog.route_versions(read_table(spark, route_log, ROUTE_LOG)),
        output,
        run_id,
    )


def _publish_in_order(routes: DataFrame, topic: str, commit: str) -> None:
    open_topic(routes.sparkSession, topic).publish_in_order(
        encode_routes(routes), commit
    )


def _write_rejects(rejects: DataFrame, output: str, commit: str) -> None:
    AppendTable(rejects.sparkSession, f"{output}/rejects", rejects.schema).append(
        rejects, commit
    )
