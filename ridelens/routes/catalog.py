"""Apply a batch of add and update requests to the route catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.operators.picks import last_per_key
from ridelens.operators.skew import salted_join
from ridelens.operators.timeline import Timeline, total
from ridelens.routes.changelog import differs_from, with_default_capacity
from ridelens.schemas import ROUTE, ROUTE_ATTRIBUTES

ADD, UPDATE = "POST", "PUT"
CREATED = "created"
OVERWRITTEN = "overwritten"
REJECTED = "rejected"
NOT_FOUND = "not_found"

# ROUTES_TOPIC receives every saved route; CHANGES_TOPIC receives only updates that change a route.
ROUTES_TOPIC, CHANGES_TOPIC = "Routes", "DBInfo"


def highest_id() -> Column:
    """Return an aggregate for the maximum id, or 0 if there is none. New ids start after this value."""
    return F.coalesce(F.max("id"), F.lit(0))


def with_stored_route(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Add each request's target ``id``, that route's ``stored`` attributes, and any other catalog columns."""
    verb = F.col("verb")
    target_id = F.when(verb == UPDATE, F.col("path_id")).when(
        verb == ADD, F.col("body_id")
    )
    stored = catalog.withColumn("stored", F.struct(*ROUTE_ATTRIBUTES)).drop(
        *ROUTE_ATTRIBUTES
    )
    return salted_join(
        with_default_capacity(requests).withColumn("id", target_id),
        stored,
        ["id"],
        "left",
    )


def classify_requests(
    catalog: DataFrame, requests: DataFrame, first_created_id: int | None = None
) -> DataFrame:
    """Add each request's ``outcome``, the ``id`` of the route it saves, and that route's ``stored`` attributes.

    A request that references a catalog id overwrites that route. Any other add creates one, with ids assigned
    in request order after the catalog's maximum. All remaining requests are rejected: an update never inserts,
    and it cannot target a route created by a request. The ids of those routes start at ``first_created_id``.

    If the catalog tracks the ``last_seq`` applied to each route, older requests are also rejected.
    """
    addressable = (
        catalog
        if first_created_id is None
        else catalog.filter(F.col("id") < first_created_id)
    )
    is_superseded = (
        F.col("last_seq") > F.col("seq")
        if "last_seq" in catalog.columns
        else F.lit(False)
    )
    outcome = (
        F.when(is_superseded, REJECTED)
        .when(F.col("stored").isNotNull(), OVERWRITTEN)
        .when(F.col("verb") == ADD, CREATED)
        .otherwise(REJECTED)
    )
    classified = with_stored_route(addressable, requests).withColumn("outcome", outcome)
    is_created = F.col("outcome") == CREATED
    numbered = (
        Timeline.of(classified, like=requests)
        .running(position=total(is_created.cast("int")))
        .rows
    )
    new_id = catalog.agg(highest_id()).scalar() + F.col("position")
    saved_id = F.when(is_created, new_id).when(
        F.col("outcome") == OVERWRITTEN, F.col("id")
    )
    return numbered.select(*requests.columns, "outcome", saved_id.alias("id"), "stored")


def accepted_requests(decisions: DataFrame) -> DataFrame:
    """Return the requests that save a route."""
    return decisions.filter(F.col("outcome") != REJECTED)


def rejected_requests(decisions: DataFrame) -> DataFrame:
    """Return the rejected requests with their rejection ``reason``."""
    has_route = (
        F.col("stored").isNotNull() if "stored" in decisions.columns else F.lit(False)
    )
    reason = (
        F.when(has_route, "superseded")
        .when(F.col("verb") == UPDATE, NOT_FOUND)
        .otherwise("unknown_verb")
    )
    return (
        decisions.filter(F.col("outcome") == REJECTED)
        .withColumn("reason", reason)
        .drop("outcome", "id", "stored")
    )


def saved_routes(decisions: DataFrame) -> DataFrame:
    """Return the final state of each saved route, with its latest accepted request's ``seq`` as ``last_seq``."""
    return last_per_key(
        accepted_requests(decisions).select(
            *ROUTE.names, F.col("seq").alias("last_seq")
        ),
        ["id"],
        "last_seq",
    )


def effective_updates(decisions: DataFrame) -> DataFrame:
    """Return the overwrites that change a route from its immediately preceding state."""
    overwrites = decisions.filter(F.col("outcome") == OVERWRITTEN).withColumn(
        "image", F.struct(*ROUTE_ATTRIBUTES)
    )
    compared = Timeline.of(overwrites, ["id"]).with_previous("image").rows
    return compared.filter(
        F.col("image") != F.coalesce("previous.image", "stored")
    ).select(*decisions.columns)


def summarize_updates(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per id targeted by updates, with the net ``outcome`` and the resulting attributes.

    An update replaces all attributes, nulls included, so only the latest update for each id matters.
    """
    per_id = (
        with_default_capacity(requests.filter(F.col("verb") == UPDATE))
        .groupBy("path_id")
        .agg(
            F.count("*").alias("request_count"),
            F.max("seq").alias("last_seq"),
            F.max_by(F.struct(*ROUTE_ATTRIBUTES), "seq").alias("wanted"),
        )
    )
    exists = F.col("id").isNotNull()
    outcome = (
        F.when(~exists, NOT_FOUND)
        .when(differs_from("wanted", *ROUTE_ATTRIBUTES), "changed")
        .otherwise("unchanged")
    )
    return per_id.join(catalog, F.col("path_id") == F.col("id"), "left").select(
        "path_id",
        "request_count",
        "last_seq",
        outcome.alias("outcome"),
        *[
            F.when(exists, F.col("wanted")[name]).alias(name)
            for name in ROUTE_ATTRIBUTES
        ],
    )


def updates_of_unknown_ids(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the update requests whose target id is not in the catalog."""
    updates = requests.filter(F.col("verb") == UPDATE)
    unmatched = salted_join(
        updates, catalog.select(F.col("id").alias("path_id")), ["path_id"], "anti"
    )
    return unmatched.select(*requests.columns, F.lit(NOT_FOUND).alias("reason"))


def upsert_routes(catalog: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the catalog after upserting ``routes``, which must have one row per id."""
    return catalog.join(routes.select("id"), "id", "anti").unionByName(
        routes.select(*catalog.columns)
    )
