"""Applying change feeds (inserts, updates, deletes) to the call and customer tables.

For each key with changes, the change with the greatest ``(changed_at, update_id)``
decides: a delete removes every base row of the key; an insert or update replaces
them with one row built from the change. Redelivered copies of a change (equal
``update_id``) cannot alter a maximum, and changes arriving out of order are
resolved by that order, never by arrival. The latest change per key is a ``max``
over an ordered struct, so partial aggregation collapses a key with many changes
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALL_PAYLOAD = ["customer_id", "call_date", "transcript"]
CUSTOMER_PAYLOAD = ["customer_name", "email", "region", "loyalty_tier"]


def latest_changes(updates: DataFrame, key: str, payload: list[str]) -> DataFrame:
    """One row per key: the deciding change, as ``key, op, changed_at, update_id, *payload``."""
    latest = F.max(F.struct("changed_at", "update_id", "op", *payload)).alias("c")
    return (updates.where(F.col(key).isNotNull()).groupBy(key).agg(latest)
            .select(key, "c.op", "c.changed_at", "c.update_id", *[f"c.{p}" for p in payload]))


def merge_latest(base: DataFrame, latest: DataFrame, key: str, upsert_rows: DataFrame) -> DataFrame:
    """Base rows of keys without changes (and NULL keys), plus the upserted rows."""
    kept = base.join(latest.select(key), on=key, how="left_anti")
    return kept.unionByName(upsert_rows)


def apply_call_changes(calls: DataFrame, latest: DataFrame) -> DataFrame:
    """The call table after the deciding changes ``latest`` (see :func:`latest_changes`)."""
    upserts = latest.where(F.col("op").isin("insert", "update")).select(
        "call_id", "customer_id", "call_date", "transcript")
    return merge_latest(calls.select("call_id", "customer_id", "call_date", "transcript"),
                        latest, "call_id", upserts)


def apply_call_updates(calls: DataFrame, updates: DataFrame) -> DataFrame:
    """The current call rows after every insert, edit and delete of the feed."""
    return apply_call_changes(calls, latest_changes(updates, "call_id", CALL_PAYLOAD))


def apply_customer_changes(customers: DataFrame, latest: DataFrame) -> DataFrame:
    """The customer table after the deciding changes ``latest``. Name, email, region
    and tier come from the change (NULL stays NULL); age group and signup date,
    which never change, from one base row of that id."""
    cols = ["customer_id", "customer_name", "email", "age_group", "region", "loyalty_tier", "signup_date"]
    fixed = (customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.min(F.struct("age_group", "signup_date")).alias("f")))
    upserts = (latest.where(F.col("op").isin("insert", "update"))
               .join(fixed, on="customer_id", how="left")
               .select("customer_id", "customer_name", "email", F.col("f.age_group").alias("age_group"),
                       "region", "loyalty_tier", F.col("f.signup_date").alias("signup_date")))
    return merge_latest(customers.select(*cols), latest, "customer_id", upserts)


def apply_customer_updates(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Current customer profiles after every insert, edit and delete of the feed."""
    return apply_customer_changes(customers, latest_changes(updates, "customer_id", CUSTOMER_PAYLOAD))


#: What a stored table keeps beside its own columns: the change that each row comes from, if any.
CHANGE = ["op", "changed_at", "update_id"]


def merge_changes(key: str, payload: list[str], fixed: tuple[str, ...] = ()):
    """A merge of a change feed into a stored table with the columns ``CHANGE``.

    Deleted rows stay, marked as such, because an older change that arrives later must still lose to
    the deletion. ``fixed`` columns, which changes do not carry, come from one stored row of the key.
    """
    def merge(old: DataFrame, updates: DataFrame) -> DataFrame:
        columns = [key, *payload, *CHANGE]
        known = old.where(F.col("op").isNotNull()).select(*columns)
        latest = latest_changes(updates.select(*columns).unionByName(known), key, payload)
        kept = old.where(F.col("op").isNull()).join(latest.select(key), on=key, how="left_anti")
        if fixed:
            stored = (old.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*fixed)).alias("f")))
            latest = latest.join(stored, on=key, how="left").select("*", *[f"f.{c}" for c in fixed]).drop("f")
        return kept.unionByName(latest.select(*old.columns))
    return merge


def without_deleted(stored: DataFrame) -> DataFrame:
    """The rows of a stored table that exist, without the columns ``CHANGE``."""
    return stored.where(~F.col("op").eqNullSafe("delete")).drop(*CHANGE)
