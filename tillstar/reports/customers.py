"""Customer reports: RFM scores, cohort retention, duplicate customers and REST API activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import as_total, sum_stored_amount, total
from tillstar.functions.text import comparable_email
from tillstar.operators.frames import last_per_key
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordered import group_sum, with_window_measures, running_sum
from tillstar.quality.api import COMMENTS, POSTS, USERS, ApiResource
from tillstar.quality.rules import all_rules_pass
from tillstar.storage.scratch import materialize
from tillstar.warehouse.people import find_duplicate_customers
from tillstar.warehouse.star import StarSnapshot

RFM_BUCKETS = 5


def compute_rfm_metrics(facts_df: DataFrame) -> DataFrame:
    """Compute each buyer's order count, revenue and recency in days before the latest sale overall."""
    buyers_df = materialize(
        facts_df.groupBy("customer_key").agg(
            F.max("date_key").cast("bigint").alias("last_day"),
            F.count_distinct("order_id").alias("order_count"),
            sum_stored_amount("line_total").alias("revenue"),
        )
    )
    latest_day = buyers_df.agg(F.max("last_day")).first()[0] or 0
    recency = (latest_day - F.col("last_day")).alias("recency_days")
    return buyers_df.select("customer_key", recency, "order_count", "revenue")


def compute_rfm_scores(facts_df: DataFrame) -> DataFrame:
    """Score buyers by quintile, based on the share of buyers they outrank. Ties get equal scores.

    Only distinct values are ranked, to find the lower threshold of each score. Those few thresholds
    are then applied as plain comparisons.
    """
    buyers_df = compute_rfm_metrics(facts_df)
    metrics = {
        "recency_score": as_total(-F.col("recency_days")),
        "frequency_score": as_total("order_count"),
        "monetary_score": as_total("revenue"),
    }
    unpivoted_df = buyers_df.withColumns(metrics).unpivot(
        [], list(metrics), "name", "merit"
    )
    histogram_df = unpivoted_df.groupBy("name", "merit").count()
    count_col = F.col("count")
    ranked_df = with_window_measures(
        histogram_df,
        ["name"],
        ["merit"],
        upto=running_sum(count_col),
        n=group_sum(count_col),
    )
    score = F.expr(f"1 + {RFM_BUCKETS} * (upto - count) div n").alias("score")
    thresholds = sorted(
        ranked_df.groupBy("name", score).agg(F.min("merit").alias("lowest")).collect()
    )

    def build_score_column(name: str) -> Column:
        result = F.lit(1)
        for threshold in thresholds:
            if threshold["name"] == name:
                result = F.when(
                    metrics[name] >= threshold.lowest, threshold.score
                ).otherwise(result)
        return result

    return buyers_df.withColumns({name: build_score_column(name) for name in metrics})


def compute_cohort_activity(star: StarSnapshot) -> DataFrame:
    """Compute activity by first-purchase month. Window partitions hold at most one row per month."""
    monthly_df = (
        star.calendar.describe(star.facts)
        .groupBy(
            "customer_key", F.trunc("calendar_date", "month").alias("active_month")
        )
        .agg(sum_stored_amount("line_total").alias("revenue"))
        .withColumn(
            "cohort_month",
            F.min("active_month").over(Window.partitionBy("customer_key")),
        )
    )
    months_since = (
        F.months_between("active_month", "cohort_month")
        .cast("int")
        .alias("months_since")
    )
    activity_df = monthly_df.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"), total("revenue").alias("revenue")
    )
    # Every customer is active in their first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity_df.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "revenue",
        (F.col("active_customers") / cohort_size).alias("retention"),
    )


def find_duplicate_groups(star: StarSnapshot) -> DataFrame:
    """Group customers that are transitively linked by a shared email or phone number."""
    members_df = materialize(
        _compute_customer_spend(star)
        .join(find_duplicate_customers(star.customers), "customer_key", "left")
        .select(
            "customer_key",
            F.coalesce("survivor_key", "customer_key").alias("group_key"),
            "revenue",
        )
    )
    groups_df = members_df.groupBy("group_key").agg(
        F.count("*").alias("group_size"), total("revenue").alias("group_revenue")
    )
    joined_df = lookup_join(
        members_df.drop("revenue"), groups_df, ["group_key"], "customer_key"
    )
    return joined_df.select("customer_key", "group_key", "group_size", "group_revenue")


def summarize_api_activity(records_df: DataFrame, star: StarSnapshot) -> DataFrame:
    """Summarize each REST API user's posts, comments received and spend as a customer."""
    comment_counts_df = (
        _get_latest_records(COMMENTS, records_df)
        .groupBy("post_id")
        .agg(F.count("*").alias("comments"))
    )
    authors_df = (
        _get_latest_records(POSTS, records_df)
        .join(comment_counts_df, "post_id", "left")
        .groupBy("user_id")
        .agg(F.count("*").alias("posts"), F.sum("comments").alias("comments_received"))
    )
    normalized_email = comparable_email(F.col("email")).alias("address")
    spend_df = (
        _compute_customer_spend(star)
        .groupBy(normalized_email)
        .agg(F.count("*").alias("matched_customers"), F.sum("revenue").alias("revenue"))
    )
    users_df = _get_latest_records(USERS, records_df).select(
        "user_id", "username", normalized_email
    )
    joined_df = lookup_join(users_df, spend_df, ["address"], "user_id", "left").join(
        authors_df, "user_id", "left"
    )
    count_cols = ["posts", "comments_received", "matched_customers"]
    return joined_df.fillna(0, count_cols).select(
        "user_id", "username", *count_cols, as_total("revenue").alias("revenue")
    )


def _get_latest_records(resource: ApiResource, records_df: DataFrame) -> DataFrame:
    """Return the latest fetched record per ID among valid records that fit the staging columns."""
    stageable_df = resource.validate(records_df).passed.filter(
        all_rules_pass(resource.width_rules())
    )
    return last_per_key(stageable_df, [resource.id_name], "fetch_id", "item_no")


def _compute_customer_spend(star: StarSnapshot) -> DataFrame:
    """Return all customers with their `revenue`, which is null for those without fact rows."""
    revenue_df = star.facts.groupBy("customer_key").agg(
        sum_stored_amount("line_total").alias("revenue")
    )
    return star.customers.join(revenue_df, "customer_key", "left")
