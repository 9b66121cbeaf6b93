"""Named business metrics over the enriched calls and the customer insights.

Each metric is evaluated at its own table's grain: call metrics over enriched call
rows, customer metrics over customer insight rows. A customer metric grouped by a
call dimension counts each customer once per group (the customers that have at
least one call in the group), so nothing multiplies customer rows.

Dimension names and their synonyms resolve to columns through :func:`resolve`;
a synonym shared by two dimensions is an error rather than a guess.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callpulse.functions.labels import label_score
from callpulse.functions.numeric import rounded_mean

CALL_METRICS = ["total_calls", "avg_sentiment", "negative_call_count", "positive_call_count"]
CUSTOMER_METRICS = ["total_customers", "avg_total_spend", "avg_transactions", "total_negative_calls"]

# Dimensions of each table: name -> (table, column).
DIMENSIONS = {
    "call_category": ("calls", "call_category"),
    "overall_sentiment": ("calls", "overall_sentiment"),
    "call_date": ("calls", "call_date"),
    "customer_name": ("calls", "customer_name"),
    "region": ("calls", "region"),
    "loyalty_tier": ("calls", "loyalty_tier"),
    "transcript": ("calls", "transcript"),
    "customer_name_insight": ("customers", "customer_name"),
    "sentiment_trend": ("customers", "sentiment_trend"),
    "latest_call_category": ("customers", "latest_call_category"),
    "latest_call_sentiment": ("customers", "latest_call_sentiment"),
    "last_negative_category": ("customers", "last_negative_category"),
}

# Other names people use for dimensions and metrics.
SYNONYMS = {
    "category": ["call_category"], "topic": ["call_category"], "issue type": ["call_category"],
    "complaint type": ["call_category"],
    "sentiment": ["overall_sentiment"], "mood": ["overall_sentiment"], "tone": ["overall_sentiment"],
    "customer": ["customer_name", "customer_name_insight"], "caller": ["customer_name"],
    "client": ["customer_name"], "client name": ["customer_name_insight"],
    "area": ["region"], "geography": ["region"],
    "tier": ["loyalty_tier"], "membership level": ["loyalty_tier"],
    "trend": ["sentiment_trend"], "direction": ["sentiment_trend"],
    "last complaint topic": ["last_negative_category"],
    "call count": ["total_calls"], "number of calls": ["total_calls"], "interactions": ["total_calls"],
    "average sentiment": ["avg_sentiment"], "mean sentiment": ["avg_sentiment"],
    "complaints": ["negative_call_count"], "negative interactions": ["negative_call_count"],
    "positive interactions": ["positive_call_count"],
    "average spend": ["avg_total_spend"], "mean spend": ["avg_total_spend"],
}


def resolve(name: str) -> str:
    """Canonical dimension or metric name for ``name`` or one of its synonyms."""
    key = name.strip().lower()
    if key in DIMENSIONS or key in CALL_METRICS or key in CUSTOMER_METRICS:
        return key
    targets = SYNONYMS.get(key)
    if not targets:
        raise KeyError(f"unknown dimension or metric: {name!r}")
    if len(targets) > 1:
        raise KeyError(f"ambiguous name {name!r}: could be any of {targets}")
    return targets[0]


def call_metric_columns(names: list[str] | None = None) -> list[Column]:
    """Aggregate columns of the call metrics over enriched call rows."""
    score = label_score(F.col("overall_sentiment"))
    cols = {
        "total_calls": F.count("call_id").alias("total_calls"),
        "avg_sentiment": rounded_mean(F.sum(score), F.count(score), 4).alias("avg_sentiment"),
        "negative_call_count": F.count_if(F.col("overall_sentiment") == "negative").alias("negative_call_count"),
        "positive_call_count": F.count_if(F.col("overall_sentiment") == "positive").alias("positive_call_count"),
    }
    return [cols[n] for n in (names or CALL_METRICS)]


def customer_metric_columns(names: list[str] | None = None) -> list[Column]:
    """Aggregate columns of the customer metrics over customer insight rows."""
    cols = {
        "total_customers": F.count("customer_id").alias("total_customers"),
        "avg_total_spend": rounded_mean(F.sum("total_spend"), F.count("total_spend"), 21).alias("avg_total_spend"),
        "avg_transactions": rounded_mean(F.sum("total_transactions"), F.count("total_transactions"), 21)
        .alias("avg_transactions"),
        "total_negative_calls": F.sum("negative_call_count").cast("long").alias("total_negative_calls"),
    }
    return [cols[n] for n in (names or CUSTOMER_METRICS)]


def call_metrics(enriched: DataFrame, by: list[str] | None = None,
                 names: list[str] | None = None) -> DataFrame:
    """Call metrics grouped by call dimensions (NULL forms its own group)."""
    return enriched.groupBy(*(by or [])).agg(*call_metric_columns(names))


def customer_metrics(insights: DataFrame, by: list[str] | None = None,
                     names: list[str] | None = None) -> DataFrame:
    """Customer metrics grouped by customer dimensions."""
    return insights.groupBy(*(by or [])).agg(*customer_metric_columns(names))


def metrics_over_both(enriched: DataFrame, insights: DataFrame) -> DataFrame:
    """All eight metrics over the whole data, each at its own grain, in one pass.

    Call rows and customer rows are stacked with a side tag and aggregated once with
    conditional aggregates, so no join (and no pairing of rows) is needed.
    """
    calls = enriched.select("call_id", "overall_sentiment", F.lit(True).alias("_is_call"))
    customers = insights.select("customer_id", "total_spend", "total_transactions",
                                "negative_call_count", F.lit(False).alias("_is_call"))
    stacked = calls.unionByName(customers, allowMissingColumns=True)
    is_call = F.col("_is_call")

    def on_calls(c: Column) -> Column:
        return F.when(is_call, c)

    def on_customers(c: Column) -> Column:
        return F.when(~is_call, c)

    score = on_calls(label_score(F.col("overall_sentiment")))
    return stacked.agg(
        F.count(on_calls(F.col("call_id"))).alias("total_calls"),
        rounded_mean(F.sum(score), F.count(score), 4).alias("avg_sentiment"),
        F.count_if(is_call & (F.col("overall_sentiment") == "negative")).alias("negative_call_count"),
        F.count_if(is_call & (F.col("overall_sentiment") == "positive")).alias("positive_call_count"),
        F.count(on_customers(F.col("customer_id"))).alias("total_customers"),
        rounded_mean(F.sum(on_customers(F.col("total_spend"))),
                     F.count(on_customers(F.col("total_spend"))), 21).alias("avg_total_spend"),
        rounded_mean(F.sum(on_customers(F.col("total_transactions"))),
                     F.count(on_customers(F.col("total_transactions"))), 21).alias("avg_transactions"),
        F.sum(on_customers(F.col("negative_call_count"))).cast("long").alias("total_negative_calls"),
    )


#: Metrics that count rows, and so are 0 where a group has none.
COUNTED = ["total_calls", "negative_call_count", "positive_call_count", "total_customers"]


def _or_zero(metric: Column, name: str) -> Column:
    return F.coalesce(metric, F.lit(0).cast("long")).alias(name) if name in COUNTED else metric


def metrics_across_grain(enriched: DataFrame, insights: DataFrame, by: list[str],
                         call_names: list[str] | None = None,
                         customer_names: list[str] | None = None) -> DataFrame:
    """Call and customer metrics by call dimensions.

    Customer metrics use the distinct (group, customer) pairs of the call rows
    joined to one insight row per customer: each customer counts once per group.
    The two halves are joined null-safely on the group columns.
    """
    calls = call_metrics(enriched, by, call_names)
    members = (enriched.where(F.col("customer_id").isNotNull())
               .select(*by, "customer_id").distinct())
    customer_side = (members.join(insights, on="customer_id", how="inner")
                     .groupBy(*[members[c] for c in by])
                     .agg(*customer_metric_columns(customer_names)))
    cond = [calls[c].eqNullSafe(customer_side[c]) for c in by]
    joined = calls.join(customer_side, on=cond, how="left")
    out_cols = [calls[c] for c in by]
    out_cols += [calls[n] for n in (call_names or CALL_METRICS)]
    out_cols += [_or_zero(customer_side[n], n) for n in (customer_names or CUSTOMER_METRICS)]
    return joined.select(*out_cols)


def evaluate_metrics(enriched: DataFrame, insights: DataFrame, names: list[str],
                     by: list[str] | None = None, where: Column | None = None,
                     where_on: str = "calls") -> DataFrame:
    """Named metrics by named dimensions, each metric at its own grain.

    ``names`` and ``by`` may use synonyms (see :func:`resolve`). ``where`` filters
    the rows of one table (``where_on``: ``calls`` or ``customers``) before
    grouping, and the other table through the customers that are left. Dimensions of
    both tables may be mixed. Call metrics grouped by customer dimensions, or customer metrics by
    call dimensions, go through the many-to-one relationship: each customer counts
    once per group.
    """
    metrics = [resolve(n) for n in names]
    dims = [resolve(d) for d in (by or [])]
    unknown = [m for m in metrics if m not in CALL_METRICS + CUSTOMER_METRICS]
    if unknown:
        raise KeyError(f"not metrics: {unknown}")
    if any(d not in DIMENSIONS for d in dims):
        raise KeyError(f"not dimensions: {[d for d in dims if d not in DIMENSIONS]}")
    calls = enriched.where(where) if where is not None and where_on == "calls" else enriched
    customers = insights.where(where) if where is not None and where_on == "customers" else insights
    call_names = [m for m in metrics if m in CALL_METRICS]
    customer_names = [m for m in metrics if m in CUSTOMER_METRICS]
    tables = {DIMENSIONS[d][0] for d in dims}
    columns = [DIMENSIONS[d][1] for d in dims]
    if where is not None and where_on == "calls":
        customers = customers.join(calls.select("customer_id").distinct(), "customer_id", "left_semi")
    elif where is not None:
        calls = calls.join(customers.select("customer_id"), "customer_id", "left_semi")
    if len(tables) > 1:
        keys = [f"_dim{i}" for i in range(len(dims))]
        owned = {k: c for k, d, c in zip(keys, dims, columns) if DIMENSIONS[d][0] == "customers"}
        tagged = calls.join(customers.select("customer_id", *[F.col(c).alias(k) for k, c in owned.items()]),
                            "customer_id", "left")
        tagged = tagged.withColumns({k: F.col(c) for k, c in zip(keys, columns) if k not in owned})
        return metrics_across_grain(tagged, customers, keys).select(
            *[F.col(k).alias(c) for k, c in zip(keys, columns)], *metrics)
    table = tables.pop() if tables else None
    if table in (None, "calls") and not customer_names:
        return call_metrics(calls, columns, call_names)
    if table in (None, "customers") and not call_names:
        return customer_metrics(customers, columns, customer_names)
    if table == "calls":
        return metrics_across_grain(calls, customers, columns).select(*columns, *metrics)
    if table is None:
        both = metrics_over_both(calls, customers)
        return both.select(*metrics)
    # Call metrics by a customer dimension: each call takes its customer's value.
    dim_cols = [F.col(c).alias(f"_dim{i}") for i, c in enumerate(columns)]
    keys = [f"_dim{i}" for i in range(len(columns))]
    tagged = calls.join(customers.select("customer_id", *dim_cols), on="customer_id", how="left")
    per_calls = call_metrics(tagged, keys, call_names)
    per_customers = customer_metrics(customers.select("*", *dim_cols), keys, customer_names)
    cond = [per_calls[k].eqNullSafe(per_customers[k]) for k in keys]
    return per_calls.join(per_customers, on=cond, how="full_outer").select(
        *[F.coalesce(per_calls[k], per_customers[k]).alias(c) for k, c in zip(keys, columns)],
        *[_or_zero(per_calls[m], m) for m in call_names], *[_or_zero(per_customers[m], m) for m in customer_names])
