"""Decode poll documents and pair each poll with the previous one.

A decoded poll remains a single row with its listings stored as arrays. This distinguishes an empty
response from a failed fetch, and lets per-poll metrics and comparisons run without further shuffles.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.arrays import full_outer_join_arrays
from tallywatch.functions.parsing import parse_json
from tallywatch.operators.windows import Ordering, with_lag
from tallywatch.telemetry.listings import PODS, Listing

POLL_KEYS = ("cluster_id", "poll_id", "poll_ts")

# Partition keys for comparing consecutive polls.
CLUSTER_KEYS = ("cluster_id",)
APPLICATION_KEYS = ("cluster_id", "app_id")
EXECUTOR_KEYS = ("cluster_id", "app_id", "executor_id")

# A function that adds each row's ``previous`` row, partitioned by keys and ordered by poll ID. See ``with_previous``.
LagFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def is_decoded(docs: DataFrame) -> bool:
    """Return whether ``docs`` contains decoded polls rather than raw documents."""
    return "app_id" in docs.columns and "apps" not in docs.columns


def parse_fetches(docs: DataFrame, *listings: Listing) -> DataFrame:
    """Replace each listing's JSON column with its parsed document, or null for a failed fetch.

    Unless only pods are requested, ``app_id`` is added: the first application listed, or null when
    the driver is disconnected. Driver listings are treated as failed fetches while disconnected.
    """
    if _needs_application(listings):
        docs = docs.withColumn("apps", parse_json("apps", "array<struct<id: string>>"))
        docs = docs.withColumn("app_id", F.get("apps", 0)["id"])
    for listing in listings:
        raw_json = F.col(listing.column)
        json_to_parse = (
            F.when(F.col("app_id").isNotNull(), raw_json)
            if listing.describes_application
            else raw_json
        )
        docs = docs.withColumn(
            listing.column, parse_json(json_to_parse, listing.schema)
        )
    return docs


def decode_deliveries(docs: DataFrame, *listings: Listing) -> DataFrame:
    """Decode each row's listings into arrays of entries, or null for a failed fetch. Does not shuffle."""
    app_cols = ["app_id"] if _needs_application(listings) else []
    if is_decoded(docs):
        return reduce(narrowed, listings, docs).select(
            *POLL_KEYS, *app_cols, *(listing.column for listing in listings)
        )
    listing_cols = (
        listing.entries(F.col(listing.column)).alias(listing.column)
        for listing in listings
    )
    return parse_fetches(docs, *listings).select(*POLL_KEYS, *app_cols, *listing_cols)


def decode_polls(docs: DataFrame, *listings: Listing) -> DataFrame:
    """Apply ``decode_deliveries`` and deduplicate the polls, unless they were already decoded.

    Duplicates are combined before the shuffle, which carries no raw JSON. Plans that use the result
    several times reuse that shuffle instead of parsing again.
    """
    deliveries = decode_deliveries(docs, *listings)
    return deliveries if is_decoded(docs) else deliveries.distinct()


def filter_successful_fetches(polls: DataFrame, listing: Listing) -> DataFrame:
    """Return the polls in which ``listing`` was fetched successfully, dropping the other listings."""
    app_cols = ["app_id"] if listing.describes_application else []
    return polls.where(F.col(listing.column).isNotNull()).select(
        *POLL_KEYS, *app_cols, listing.column
    )


def narrowed(polls: DataFrame, listing: Listing) -> DataFrame:
    """Project the decoded entries of ``listing`` to its key and selected fields."""
    fields = (
        F.col(listing.column)[name].alias(name)
        for name in (*listing.key, *listing.fields)
    )
    return polls.withColumn(listing.column, F.arrays_zip(*fields))


def pod_lists(docs: DataFrame, *fields: str) -> DataFrame:
    """Return one row per successful pod fetch, with each pod's name and ``fields``."""
    return filter_successful_fetches(decode_polls(docs, PODS.only(*fields)), PODS)


def unnest(rows: DataFrame, column: str) -> DataFrame:
    """Explode an array of structs into one row per non-null entry, replacing the array with the entry's fields."""
    # A plain explode makes the optimizer add a size filter, which would build the array a second time.
    exploded = rows.withColumn(column, F.explode_outer(column)).where(
        F.col(column).isNotNull()
    )
    return exploded.select("*", f"{column}.*").drop(column)


def entries(polls: DataFrame, listing: Listing) -> DataFrame:
    """Return one row per decoded poll and entry of ``listing``."""
    return unnest(filter_successful_fetches(polls, listing), listing.column)


def extract_observations(docs: DataFrame, listing: Listing) -> DataFrame:
    """Decode the documents and return one row per poll and entry of ``listing``."""
    return entries(decode_polls(docs, listing), listing)


def poll_order(keys: Sequence[str]) -> Ordering:
    """Return an ordering by poll ID in blocks of at most 4,096. The second block level handles large ID gaps."""
    return Ordering(keys, ["poll_id"], block_bits=[12, 26])


def with_previous(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``previous``: the non-key columns of the preceding row with the same keys, or null for the first row.

    This is the batch ``LagFunction``. The streaming version also keeps state across micro-batches.
    """
    payload = F.struct(*(name for name in rows.columns if name not in keys))
    return with_lag(rows, poll_order(keys), "previous", payload)


def changed_entries(
    fetch_pairs: DataFrame, listing: Listing, also: Column | None = None
) -> DataFrame:
    """Diff each listing against its ``previous`` value: one row per changed entry, with ``before`` and ``after``.

    ``before`` is null for an added entry and ``after`` is null for a deleted one. Polls that match the
    ``also`` condition yield their unchanged entries too.
    """
    include_unchanged = F.lit(False) if also is None else also
    before = F.col("previous")[listing.column]
    after = F.col(listing.column)
    changed_polls = fetch_pairs.where(
        include_unchanged | ~before.eqNullSafe(after)
    ).withColumns(
        {
            "previous_poll_id": F.col("previous.poll_id"),
            "pairs": full_outer_join_arrays(before, after, listing.key),
        }
    )
    entry_pairs = unnest(changed_polls.drop("previous", listing.column), "pairs")
    return entry_pairs.where(
        include_unchanged | ~F.col("before").eqNullSafe(F.col("after"))
    )


def _needs_application(listings: Sequence[Listing]) -> bool:
    return not listings or any(listing.describes_application for listing in listings)
