"""Entity resolution for clients, travellers and trips in the portal data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.bookings import is_cancelled
from tripledger.functions.periods import seconds_between
from tripledger.functions.text import fold
from tripledger.operators.components import label_components
from tripledger.operators.skew import skew_join, salted_join, repartition_by_key
from tripledger.operators.spelling import build_single_edit_edges
from tripledger.sources.folders import materialize

MIN_PHONE_DIGITS = 10

# Pair generation for a large group of matching bookings is spread over up to this many tasks.
PAIR_SALTS = 1024
# Number of buckets per salt value within a traveller's time window.
CELLS_PER_SALT = 16


def cluster_client_names(portal: DataFrame) -> DataFrame:
    """Cluster client names linked by single edits and propose each cluster's most frequent name."""
    names = materialize(
        portal.filter("corporate != ''")
        .groupBy("corporate")
        .agg(F.count("*").alias("booking_count"))
        .withColumns(
            {"text": fold("corporate"), "name_id": F.monotonically_increasing_id()}
        )
    )
    normalized = (
        names.filter("text != ''").groupBy("text").agg(F.min("name_id").alias("node"))
    )
    node_id = F.coalesce("node", "name_id")
    nodes = skew_join(names, normalized, ["text"], "left").withColumn("node", node_id)
    members = label_components(
        nodes, "node", build_single_edit_edges(repartition_by_key(normalized, ["node"]))
    )
    name_order = F.struct(-F.col("booking_count"), "corporate")
    clusters = members.groupBy("node").agg(
        F.min_by("corporate", name_order).alias("proposed_name"),
        F.count("*").alias("cluster_size"),
    )
    clustered = skew_join(members, clusters, ["node"])
    return clustered.select(
        "corporate", "booking_count", "proposed_name", "cluster_size"
    )


def _normalized_contacts() -> Column:
    """Return an array of the normalized phone number and email, with nulls for placeholders."""
    digits = F.regexp_replace("mobile", "[^0-9]+", "")
    is_phone = (F.length(digits) >= MIN_PHONE_DIGITS) & ~digits.rlike(r"\A(.)\1*+\z")
    is_email = F.col("email").contains("@")
    return F.array(F.when(is_phone, digits), F.when(is_email, F.lower("email")))


def resolve_traveller_identities(portal: DataFrame, max_names: int = 5) -> DataFrame:
    """Group bookings into connected components linked by shared contact details.

    A contact used with more than `max_names` traveller names is treated as generic (such as a
    travel desk) and creates no links.
    """
    name = F.when(F.col("traveller") != "", F.lower("traveller"))
    contacts = F.explode(_normalized_contacts()).alias("contact")
    booking_contacts = materialize(
        portal.select("booking_id", name.alias("name"), contacts)
    )
    # Represent each contact by its lowest booking ID (the anchor). The graph then only needs an
    # edge where a booking links two contacts with different anchors.
    is_linkable = (F.count_distinct("name") <= max_names) & (F.count("*") > 1)
    anchors = materialize(
        booking_contacts.filter("contact IS NOT NULL")
        .groupBy("contact")
        .agg(
            F.when(is_linkable, F.min("booking_id")).alias("anchor"),
            F.count("*").alias("uses"),
        )
    )
    booking_anchors = materialize(
        salted_join(booking_contacts, anchors, ["contact"], "uses", ["booking_id"])
        .groupBy("booking_id")
        .agg(
            F.coalesce(F.min("anchor"), "booking_id").alias("a"),
            F.max("anchor").alias("b"),
        )
    )
    members = materialize(
        label_components(booking_anchors.drop("b"), "a", edges=booking_anchors)
    )
    groups = members.groupBy("a").agg(
        F.min("booking_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_join(members, groups, ["a"], "group_size", ["booking_id"]).drop("a")


def _repartition_and_join(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Repartition both sides and join them, since AQE cannot anticipate a high join fan-out."""
    return repartition_by_key(left, join_keys).join(
        repartition_by_key(right, join_keys), join_keys
    )


def _join_buckets_salted(
    early: DataFrame, late: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join buckets on `join_keys`. For hot keys, salt `late` and replicate `early` per salt."""
    salt_counts = late.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / CELLS_PER_SALT).alias("salt_count")
    )
    early, late = (
        skew_join(
            buckets, salt_counts.filter("salt_count > 1"), join_keys, "left"
        ).fillna(1, ["salt_count"])
        for buckets in (early, late)
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("salt_count") - 1))
    bucket_salt = F.pmod(F.xxhash64("late_cell"), "salt_count")
    return _repartition_and_join(
        repartition_by_key(early, [*join_keys, "early_cell"])
        .withColumn("cell_salt", all_salts)
        .drop("salt_count"),
        late.withColumn("cell_salt", bucket_salt).drop("salt_count"),
        [*join_keys, "cell_salt"],
    )


def find_close_pickup_pairs(portal: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Find pairs of a traveller's active bookings with close pickups and no shared booking number.

    Bookings are bucketed (`cell`) by traveller, booking number and time window (`stretch`), with
    windows sized to the maximum gap. Each bucket is compared only with buckets in the same or next
    window, so bookings that share a number are never joined, however many there are.
    """
    max_gap_seconds = max_gap_minutes * 60
    traveller_key = ["corporate", "traveller"]
    pickup_seconds = seconds_between(
        F.lit("1970-01-01").cast("timestamp_ntz"), F.col("cab_required_on")
    )
    bucket = F.struct(
        F.floor(pickup_seconds / (max_gap_seconds + 1)).cast("long").alias("stretch"),
        "booking_no",
    )
    bookings = materialize(
        portal.filter(
            "corporate != '' AND traveller != '' AND cab_required_on IS NOT NULL"
        )
        .filter(~is_cancelled())
        .withColumn("traveller", F.lower("traveller"))
        .withColumns(
            {
                "at": pickup_seconds,
                "cell": bucket,
                "salt": F.pmod(F.hash("booking_id"), PAIR_SALTS),
            }
        )
        .select(*traveller_key, "booking_id", "at", "cell", "salt")
    )
    buckets = bookings.groupBy(*traveller_key, "cell").agg(
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.collect_set("salt").alias("salts"),
    )

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.toDF(
            *(
                name if name in traveller_key else f"{prefix}_{name}"
                for name in df.columns
            )
        )

    def is_within_gap(early_col: str, late_col: str) -> Column:
        return F.col(late_col) - F.col(early_col) <= max_gap_seconds

    candidate_windows = F.array(
        *(F.col("early_cell.stretch") + offset for offset in (0, 1))
    )
    bucket_pairs = _join_buckets_salted(
        prefix_columns(buckets, "early").withColumn(
            "stretch", F.explode(candidate_windows)
        ),
        prefix_columns(buckets, "late").withColumn(
            "stretch", F.col("late_cell.stretch")
        ),
        [*traveller_key, "stretch"],
    ).filter(
        F.expr(
            "early_cell.booking_no != late_cell.booking_no OR early_cell.booking_no = ''"
        )
        & (F.col("early_cell") <= F.col("late_cell"))
        & is_within_gap("early_last", "late_first")
    )
    candidates = skew_join(
        prefix_columns(bookings, "early"), bucket_pairs, [*traveller_key, "early_cell"]
    )
    salted_candidates = repartition_by_key(
        candidates.filter(is_within_gap("early_at", "late_first")),
        ["early_booking_id", "late_cell"],
    ).withColumn("late_salt", F.explode("late_salts"))
    return (
        _repartition_and_join(
            salted_candidates,
            prefix_columns(bookings, "late"),
            [*traveller_key, "late_cell", "late_salt"],
        )
        .filter(is_within_gap("early_at", "late_at"))
        .filter("early_cell != late_cell OR early_booking_id < late_booking_id")
        .select(
            F.least("early_booking_id", "late_booking_id").alias("first_booking_id"),
            F.greatest("early_booking_id", "late_booking_id").alias(
                "second_booking_id"
            ),
            "corporate",
            F.floor(F.abs(F.col("late_at") - F.col("early_at")))
            .cast("long")
            .alias("gap_seconds"),
        )
    )
