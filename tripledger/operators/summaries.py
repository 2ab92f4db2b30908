"""Sketches and compact aggregates that answer queries without rescanning the source rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.bookings import has_booking_number
from tripledger.functions.periods import seconds_between
from tripledger.operators.cleaning import clean_rule_cells
from tripledger.operators.rules import Rules
from tripledger.operators.skew import skew_join
from tripledger.schemas import BOOKING_KEY, MONTH_KEY

# 2 ** 14 registers give a HyperLogLog sketch a standard error of 0.8 percent.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Four booking numbers per 64-bit word, at six bits each, give about 0.4 percent false positives.
NUMBERS_PER_WORD = 4
BITS_PER_NUMBER = 6


def booking_sketches(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per client and month, count rows with a booking number and build a mergeable HLL `sketch`."""
    sketch = F.hll_sketch_agg(F.xxhash64("branch_id", "booking_no"), SKETCH_PRECISION)
    return (
        skew_join(
            clean_rule_cells(rows).filter(has_booking_number()),
            catalog,
            ["snapshot_id"],
        )
        .groupBy("corporate", "file_month")
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )


def estimate_bookings(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Merge sketches into a total row count and an estimate of distinct bookings per group."""
    return sketches.groupBy(*group_cols).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("booking_estimate"),
    )


def estimate_lead_time_quantiles(portal: DataFrame) -> DataFrame:
    """Estimate quantiles of the hours from booking to pickup, per hub and trip type."""
    percentiles = (50, 90, 99)
    lead_seconds = seconds_between(F.col("booking_on"), F.col("cab_required_on"))
    lead_hours = (lead_seconds * 10**6).cast("double") / (3_600 * 10**6)
    quantiles = F.percentile_approx(
        lead_hours, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        portal.filter("booking_on IS NOT NULL AND cab_required_on IS NOT NULL")
        .groupBy("hub", "run")
        .agg(
            F.count("*").alias("booking_count"),
            *(
                quantiles[i].alias(f"p{percentile}_hours")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitter_clients(
    rows: DataFrame, rules: Rules, share_denominator: int = 200
) -> DataFrame:
    """Find clients with at least 1 / `share_denominator` of all rows, and their matching rule list.

    Map-side partial aggregation makes exact counts no more expensive than a sketch.
    """
    counts = (
        clean_rule_cells(rows).filter("corporate != ''").groupBy("corporate").count()
    )
    rule_name = (
        F.when(rules.is_denied, "denied")
        .when(rules.is_key_account, "key_account")
        .otherwise("none")
    )
    return counts.select(
        "corporate",
        F.col("count").alias("row_estimate"),
        counts.agg(F.sum("count")).scalar().alias("total_rows"),
        rule_name.alias("rule_name"),
    ).filter(F.col("row_estimate") * share_denominator >= F.col("total_rows"))


def _bloom_filter_slot() -> list[Column]:
    """Return a booking number's word index and bitmask in its month's Bloom filter."""
    key_hash = F.xxhash64(*BOOKING_KEY, F.lit("bits"))
    positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(BITS_PER_NUMBER)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    )
    word_no = F.pmod(F.xxhash64(*BOOKING_KEY), "word_count")
    bitmask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return [word_no.alias("word_no"), bitmask.alias("own_bits")]


def ledger_filter(ledger: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of each month's booking numbers, at about two bytes per number.

    The filter is a table of 64-bit words rather than one value per month, so a month of any size
    can be built, stored and probed in parallel.
    """
    booking_keys = ledger.select(*BOOKING_KEY).distinct()
    word_count = F.ceil(F.count("*") / NUMBERS_PER_WORD)
    filter_sizes = booking_keys.groupBy(*MONTH_KEY).agg(word_count.alias("word_count"))
    return (
        skew_join(booking_keys, filter_sizes, MONTH_KEY)
        .select(*MONTH_KEY, "word_count", *_bloom_filter_slot())
        .groupBy(*MONTH_KEY, "word_count", "word_no")
        .agg(F.bit_or("own_bits").alias("bits"))
    )


def probe_ledger_filter(booking_keys: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Probe a `ledger_filter` and add `maybe_seen`. False means the number is definitely new."""
    filter_sizes = bloom_filter.select(*MONTH_KEY, "word_count").distinct()
    probes = skew_join(booking_keys, filter_sizes, MONTH_KEY, "left").select(
        *BOOKING_KEY, *_bloom_filter_slot()
    )
    maybe_seen = (
        F.col("bits").bitwiseAND(F.col("own_bits")).eqNullSafe(F.col("own_bits"))
    )
    probed = skew_join(probes, bloom_filter, [*MONTH_KEY, "word_no"], "left")
    return probed.select(*BOOKING_KEY, maybe_seen.alias("maybe_seen"))
