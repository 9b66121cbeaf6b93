"""Data checks. Each returns a DataFrame of violations or counts.

Every check is an aggregation (partial aggregation first, so a key holding a third
of all rows still reduces map-side) followed, where needed, by joins of the
already-aggregated sides. Nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callpulse.sources.schemas import RAW_KEYS


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_key_counts(tables: dict[str, DataFrame], keys: dict[str, str] | None = None) -> DataFrame:
    """Per key column: rows whose key is NULL and whether the check passed."""
    keys = keys or RAW_KEYS
    frames = [
        df.agg(F.count_if(F.col(keys[name]).isNull()).alias("null_rows"))
        .select(F.lit(name).alias("table_name"), F.lit(keys[name]).alias("column_name"),
                F.col("null_rows").cast("long").alias("null_rows"))
        for name, df in tables.items()
    ]
    return _union_all(frames).withColumn("passed", F.col("null_rows") == 0)


def accepted_values(df: DataFrame, accepted: dict[str, list[str]]) -> DataFrame:
    """``(column_name, bad_value, row_count)`` for non-NULL values outside those accepted for
    their column; comparison is exact. ``df`` is read once, whatever the number of columns."""
    bad = [F.when(~F.col(name).isin(*values), F.struct(F.lit(name).alias("column_name"), F.col(name).alias("bad_value")))
           for name, values in accepted.items()]
    return (df.select(F.inline(F.array_compact(F.array(*bad))))
            .groupBy("column_name", "bad_value").agg(F.count(F.lit(1)).alias("row_count")))


def model_tests(enriched: DataFrame, insights: DataFrame, categories: list[str],
                sentiments: list[str]) -> DataFrame:
    """The declared tests of the two models, one row each with its failure count."""
    enriched_counts = enriched.agg(
        F.count_if(F.col("call_id").isNull()).alias("call_id_nulls"),
        F.count_if(F.col("call_category").isNotNull() & ~F.col("call_category").isin(*categories))
        .alias("bad_categories"),
        F.count_if(F.col("overall_sentiment").isNotNull() & ~F.col("overall_sentiment").isin(*sentiments))
        .alias("bad_sentiments"),
    )
    insight_counts = insights.agg(F.count_if(F.col("customer_id").isNull()).alias("customer_id_nulls"))

    def test(counts: DataFrame, name: str, model: str, column: str, failures: str) -> DataFrame:
        return counts.select(F.lit(name).alias("test_name"), F.lit(model).alias("model"),
                             F.lit(column).alias("column_name"),
                             F.col(failures).cast("long").alias("failures"))

    report = _union_all([
        test(enriched_counts, "not_null", "enriched_calls", "call_id", "call_id_nulls"),
        test(insight_counts, "not_null", "customer_insights", "customer_id", "customer_id_nulls"),
        test(enriched_counts, "accepted_values", "enriched_calls", "call_category", "bad_categories"),
        test(enriched_counts, "accepted_values", "enriched_calls", "overall_sentiment", "bad_sentiments"),
    ])
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def key_problems(customers: DataFrame, transactions: DataFrame, calls: DataFrame) -> DataFrame:
    """Repeated primary keys of the three raw tables, and customer ids referenced by
    purchases or calls that no customer row holds."""
    def duplicates(df: DataFrame, table: str, key: str) -> DataFrame:
        return (
            df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                    F.lit("duplicate").alias("kind"), F.col(key).alias("key_value"), "row_count")
        )

    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()

    def orphans(df: DataFrame, table: str) -> DataFrame:
        refs = (df.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("row_count")))
        return (
            refs.join(known, on="customer_id", how="left_anti")
            .select(F.lit(table).alias("table_name"), F.lit("customer_id").alias("column_name"),
                    F.lit("orphan").alias("kind"), F.col("customer_id").alias("key_value"), "row_count")
        )

    return _union_all([
        duplicates(customers, "customers", "customer_id"),
        duplicates(transactions, "transactions", "transaction_id"),
        duplicates(calls, "call_transcripts", "call_id"),
        orphans(transactions, "transactions"),
        orphans(calls, "call_transcripts"),
    ])


def min_children(customers: DataFrame, transactions: DataFrame, calls: DataFrame,
                 min_transactions: int = 10, min_calls: int = 2) -> DataFrame:
    """Customers with fewer than ``min_transactions`` purchases or ``min_calls`` calls."""
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    tx = transactions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("transactions"))
    cl = calls.groupBy("customer_id").agg(F.count(F.lit(1)).alias("calls"))
    counted = (ids.join(tx, on="customer_id", how="left").join(cl, on="customer_id", how="left")
               .select("customer_id",
                       F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
                       F.coalesce("calls", F.lit(0)).cast("long").alias("calls")))
    few_tx = F.col("transactions") < min_transactions
    few_calls = F.col("calls") < min_calls
    rule = (F.when(few_tx & few_calls, "both").when(few_tx, "transactions")
            .when(few_calls, "calls"))
    return counted.withColumn("failed_rule", rule).where(F.col("failed_rule").isNotNull())


#: Groups of rows whose fingerprints are compared.
GROUPS = 4096


def _fingerprints(df: DataFrame) -> DataFrame:
    """Per group of rows: their number and the sums of two 64-bit hashes, whatever the rows' order.

    Hashes skip NULLs, so a mark for each NULL column is hashed as well.
    """
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in df.columns])
    sums = [F.sum(F.xxhash64(F.lit(seed), *df.columns, nulls).cast("decimal(38,0)")).alias(f"_s{seed}") for seed in (1, 2)]
    return df.groupBy(_group(df.columns).alias("_g")).agg(F.count(F.lit(1)).alias("_n"), *sums)


def _group(columns: list[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(GROUPS))


def multiset_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Row values whose count differs between ``a`` and ``b`` (NULLs equal).

    ``side`` is ``only_a`` when ``a`` holds more copies, else ``only_b``; ``copies``
    is the difference. Both tables are first reduced to order-free fingerprints of
    groups of rows; only groups whose fingerprints differ are compared row by row,
    so equal tables shuffle nothing but fingerprints.
    """
    cols, prints = a.columns, _fingerprints(a).columns
    same = [F.count(F.lit(1)).alias("_tables"), *[F.min(c).alias(f"{c}_min") for c in prints[1:]], *[F.max(c).alias(f"{c}_max") for c in prints[1:]]]
    unequal = F.expr("_tables < 2 OR " + " OR ".join(f"{c}_min != {c}_max" for c in prints[1:]))
    differing = [row["_g"] for row in _fingerprints(a).unionByName(_fingerprints(b.select(*cols))).groupBy("_g").agg(*same)
                 .where(unequal).select("_g").collect()]
    some = lambda df: df.where(_group(cols).isin(differing)) if differing else df.limit(0)
    tagged = (some(a).select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
              .unionByName(some(b.select(*cols)).select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    counted = tagged.groupBy(*cols).agg(F.sum("_a").alias("_ca"), F.sum("_b").alias("_cb"))
    return (
        counted.where(F.col("_ca") != F.col("_cb"))
        .select(F.when(F.col("_ca") > F.col("_cb"), "only_a").otherwise("only_b").alias("side"),
                F.abs(F.col("_ca") - F.col("_cb")).cast("long").alias("copies"), *cols)
    )


def call_issues(calls: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw call rows that will enrich badly, per call and issue.

    Identical rows are grouped first (their multiplicity gives the repeated-row
    count), then looked up once against the known customer ids.
    """
    cols = ["call_id", "customer_id", "call_date", "transcript"]
    values = calls.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    known = (customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
             .withColumn("_known", F.lit(True)))
    looked_up = values.join(known, on="customer_id", how="left")
    blank = F.col("transcript").rlike(r"(?U)^\s*$")
    n = F.col("copies")

    def issue(name: str, cond: Column, count: Column = n) -> Column:
        return F.when(cond, F.struct(F.lit(name).alias("issue"), count.alias("row_count")))

    issues = F.array(
        issue("null_customer", F.col("customer_id").isNull()),
        issue("unknown_customer", F.col("customer_id").isNotNull() & F.col("_known").isNull()),
        issue("null_date", F.col("call_date").isNull()),
        issue("null_transcript", F.col("transcript").isNull()),
        issue("blank_transcript", F.col("transcript").isNotNull() & blank),
        issue("repeated_row", n > 1, n - 1),
    )
    keyed = looked_up.where(F.col("call_id").isNotNull())
    per_issue = (
        keyed.select("call_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("i"))
        .groupBy("call_id", F.col("i.issue").alias("issue"))
        .agg(F.sum("i.row_count").cast("long").alias("row_count"))
    )
    null_ids = (
        looked_up.where(F.col("call_id").isNull())
        .agg(F.sum("copies").cast("long").alias("row_count"))
        .where(F.col("row_count") > 0)
        .select(F.lit(None).cast("long").alias("call_id"), F.lit("null_call_id").alias("issue"), "row_count")
    )
    return per_issue.unionByName(null_ids)


def load_health(tables: dict[str, DataFrame], keys: dict[str, str] | None = None) -> DataFrame:
    """Row count, distinct and NULL keys, and exactly repeated rows per table."""
    keys = keys or RAW_KEYS
    frames = []
    for name, df in tables.items():
        key = keys[name]
        values = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        frames.append(values.agg(
            F.sum("_copies").alias("row_count"),
            F.count_distinct(F.col(key)).alias("distinct_keys"),
            F.sum(F.when(F.col(key).isNull(), F.col("_copies")).otherwise(0)).alias("null_keys"),
            (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
        ).select(F.lit(name).alias("table_name"),
                 *[F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long")).alias(c)
                   for c in ["row_count", "distinct_keys", "null_keys", "repeated_rows"]]))
    return _union_all(frames)


def preview(tables: dict[str, DataFrame], n: int = 5, keys: dict[str, str] | None = None) -> DataFrame:
    """The ``n`` rows with the smallest id per table (NULL ids last), each rendered as
    a JSON object of all its columns with NULL kept as null."""
    keys = keys or RAW_KEYS
    frames = []
    for name, df in tables.items():
        key = F.col(keys[name])
        row_json = F.to_json(F.struct(*[F.col(c).alias(c.lower()) for c in df.columns]),
                             {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
        first = df.orderBy(key.asc_nulls_last()).limit(n)
        frames.append(first.select(
            F.lit(name).alias("table_name"),
            F.row_number().over(_order_window(keys[name])).cast("long").alias("row_rank"),
            key.cast("long").alias("key_value"),
            row_json.alias("row_text"),
        ))
    return _union_all(frames)


def _order_window(key: str) -> Window:
    return Window.orderBy(F.col(key).asc_nulls_last())
