"""Client, agent and hub metrics for the billing review. `portal` holds cleaned bookings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.bookings import has_booking_number, is_btc, is_cancelled
from tripledger.functions.periods import fiscal_year, month_label, month_start
from tripledger.functions.reports import BTC, NON_BTC
from tripledger.operators.rules import Rules
from tripledger.operators.skew import skew_join


def find_payment_mode_outliers(
    portal: DataFrame, rules: Rules, min_bookings: int = 20, max_share: float = 0.2
) -> DataFrame:
    """Find eligible bookings whose payment class is rare for a client with enough bookings."""
    eligible = portal.filter(rules.is_eligible & (F.col("corporate") != ""))
    total = F.col("corporate_bookings")
    btc = F.col("btc_bookings")
    imbalanced_clients = (
        eligible.groupBy("corporate")
        .agg(
            F.count("*").alias("corporate_bookings"),
            F.count_if(is_btc()).alias("btc_bookings"),
        )
        .filter(
            (total >= min_bookings) & (F.least(btc, total - btc) / total <= max_share)
        )
    )
    return (
        skew_join(eligible, imbalanced_clients, ["corporate"])
        .select(
            "booking_id",
            "branch_id",
            "booking_no",
            "corporate",
            "payment_mode",
            F.when(is_btc(), BTC.route).otherwise(NON_BTC.route).alias("payment_class"),
            total,
            (F.when(is_btc(), btc).otherwise(total - btc) / total).alias("class_share"),
        )
        .filter(F.col("class_share") <= max_share)
    )


def compute_fiscal_totals(portal: DataFrame, rules: Rules) -> DataFrame:
    """Count BTC and non-BTC bookings per client and month, with month and fiscal year subtotals."""
    grain = (
        F.when(F.grouping("month_label") == 1, "year")
        .when(F.grouping("corporate") == 1, "month")
        .otherwise("corporate")
    )
    levels = ["fiscal_year", "month_label", "corporate"]
    count_cols = ["booking_count", "btc_count", "non_btc_count"]
    # Pre-aggregate by branch so the three grouping sets expand counts, not individual bookings.
    return (
        portal.filter(rules.is_eligible & F.col("cab_required_on").isNotNull())
        .groupBy(
            month_start("cab_required_on").alias("month"), "corporate", "branch_id"
        )
        .agg(
            F.count("*").alias("booking_count"),
            F.count_if(is_btc()).alias("btc_count"),
            F.count_if(~is_btc()).alias("non_btc_count"),
        )
        .withColumns(
            {"fiscal_year": fiscal_year("month"), "month_label": month_label("month")}
        )
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            grain.alias("grain"),
            *(F.sum(name).alias(name) for name in count_cols),
            F.count_distinct("branch_id").alias("branch_count"),
        )
        .fillna("", levels)
        .select("grain", *levels, *count_cols, "branch_count")
    )


def compute_monthly_agent_stats(portal: DataFrame, rules: Rules) -> DataFrame:
    """Count total, cancelled, incomplete and late bookings per agent and entry month."""
    is_incomplete = (
        ~has_booking_number()
        | (F.col("payment_mode") == "")
        | (F.col("cost_code") == "")
    )
    agent_window = Window.partitionBy("booking_by").orderBy("entry_month")
    is_consecutive = F.lag("entry_month").over(agent_window) == F.add_months(
        "entry_month", -1
    )
    previous_count = F.when(
        is_consecutive, F.lag("booking_count").over(agent_window)
    ).otherwise(0)
    return (
        portal.filter("booking_on IS NOT NULL")
        .groupBy("booking_by", month_start("booking_on").alias("entry_month"))
        .agg(
            F.bool_or(rules.is_allowed_agent).alias("allowed"),
            F.count("*").alias("booking_count"),
            F.count_if(is_cancelled()).alias("cancelled_count"),
            F.count_if(is_incomplete).alias("incomplete_count"),
            F.count_if(F.col("booking_on") > F.col("cab_required_on")).alias(
                "late_count"
            ),
        )
        .withColumn(
            "incomplete_share", F.col("incomplete_count") / F.col("booking_count")
        )
        .withColumn("previous_count", previous_count)
    )


def get_top_clients(portal: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top clients by non-cancelled bookings per hub and month, with their share."""
    hub_month_key = ["hub", "pickup_month"]
    counts = (
        portal.filter("corporate != '' AND cab_required_on IS NOT NULL")
        .filter(~is_cancelled())
        .groupBy(
            "hub", month_start("cab_required_on").alias("pickup_month"), "corporate"
        )
        .agg(F.count("*").alias("booking_count"))
    )
    # Compute totals outside the window so each task shuffles only its local top N rows.
    totals = counts.groupBy(*hub_month_key).agg(F.sum("booking_count").alias("total"))
    rank_window = Window.partitionBy(*hub_month_key).orderBy(
        F.desc("booking_count"), "corporate"
    )
    return (
        counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(totals, hub_month_key, "left")
        .withColumn("hub_share", F.col("booking_count") / F.col("total"))
        .select(*hub_month_key, "place", "corporate", "booking_count", "hub_share")
    )
