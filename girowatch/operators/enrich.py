"""Transfer enrichment with current or point-in-time user data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from girowatch.operators.joins import aggregate_as_of, lookup_join
from girowatch.operators.ordered import latest
from girowatch.operators.records import drop_null_keys
from girowatch.schemas import EVENT_ORDER, POSITION_COLUMNS, TRANSFER


def with_user(
    transfers: DataFrame, users: DataFrame, party: str = "rec_key", how: str = "inner"
) -> DataFrame:
    """Add the current ``user_name`` and ``user_city``, using the column named by ``party`` as the join key."""
    user_lookup = users.select("rec_key", "name", "city").toDF(
        party, "user_name", "user_city"
    )
    return lookup_join(transfers, user_lookup, [party], how)


def with_user_as_of(
    transfers: DataFrame, user_records: DataFrame, party: str = "rec_key"
) -> DataFrame:
    """Add ``user_name``, ``user_city`` and ``user_ts`` from the user record as of each transfer's event time.

    Every transfer is kept. All three columns are null if no record existed yet; a tombstone sets only ``user_ts``.
    """
    version = struct("name", "city", "ts").alias("version")
    versions = user_records.select(col("rec_key").alias(party), *EVENT_ORDER, version)
    joined = aggregate_as_of(transfers, versions, [party], user=latest("version"))
    return joined.withColumns(
        {f"user_{name}": col("user")[name] for name in ("name", "city", "ts")}
    ).drop("user")


def enriched_columns() -> list[Column]:
    """Return the columns that project a transfer joined with its user onto ``schemas.TRANSFER_WITH_USER``."""
    transfer_columns = [
        col(name).alias(f"banktransfer_{name}") for name in TRANSFER.names
    ]
    return [*transfer_columns, col("user_name"), col("user_city")]


def enrich(
    transfers: DataFrame,
    users: DataFrame,
    output_columns: Sequence[Column] | None = None,
) -> DataFrame:
    """Return one enriched record per transfer whose key matches a current user.

    ``output_columns`` overrides the default projection with any expressions over the transfer's columns,
    ``user_name`` and ``user_city``.
    """
    return with_user(transfers, users).select(
        *POSITION_COLUMNS, "rec_key", *(output_columns or enriched_columns())
    )


def enrich_as_of(transfers: DataFrame, user_records: DataFrame) -> DataFrame:
    """Return one enriched record per transfer whose key matched a user as of its event time."""
    joined = with_user_as_of(drop_null_keys(transfers), user_records).where(
        isnotnull("user_city")
    )
    return joined.select(
        *POSITION_COLUMNS, "ts", "rec_key", *enriched_columns(), "user_ts"
    )


def find_unmatched_transfers(
    transfers: DataFrame, user_records: DataFrame
) -> DataFrame:
    """Return transfers with no matching user as of their event time, along with the reason."""
    joined = with_user_as_of(transfers.select(*EVENT_ORDER, "rec_key"), user_records)
    known_keys = user_records.select("rec_key", lit(True).alias("ever_seen")).distinct()
    reason = (
        when(isnull("rec_key"), "no_key")
        .when(isnull("ever_seen"), "unknown")
        .when(isnull("user_ts"), "not_yet_known")
        .otherwise("deleted")
    )
    unmatched = lookup_join(
        joined.where(isnull("user_city")), known_keys, ["rec_key"], "left"
    )
    return unmatched.select(*POSITION_COLUMNS, "ts", "rec_key", reason.alias("reason"))
