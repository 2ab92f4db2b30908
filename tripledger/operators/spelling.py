"""Fuzzy matching by edit distance, using equi-joins to avoid comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.operators.skew import skew_join


def _explode_range(first: int | Column, last: int | Column) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _piece(text_col: str, segment_count: int, shift: Column | int) -> Column:
    """Extract segment `_piece_no`, using the bounds for a string of `_length` offset by `shift`."""
    start, end = (
        F.floor(F.col("_length") * (F.col("_piece_no") + step) / segment_count)
        for step in (0, 1)
    )
    return F.substring(
        text_col, (start + shift + 1).cast("int"), (end - start).cast("int")
    )


def fuzzy_join(
    texts: DataFrame, targets: DataFrame, max_distance: int, within: Sequence[str] = ()
) -> DataFrame:
    """Join `text` to each non-empty `target` within `max_distance` edits and add `distance`.

    If a target is split into `max_distance + 1` segments, at least one appears unchanged in a
    matching text near its original position (Li et al., "Pass-Join", VLDB 2011). A pair is
    returned once per matching segment.
    """
    segment_count = max_distance + 1
    segments = (
        targets.filter("target != ''")
        .withColumn("_length", F.length("target"))
        .withColumn("_piece_no", _explode_range(0, max_distance))
        .withColumn("_piece", _piece("target", segment_count, 0))
    )
    # Some unchanged segment i has at most i edits before it and the remaining edits after it.
    segment_no = F.col("_piece_no")
    shift = F.col("_shift")
    shift_from_end = F.length("text") - F.col("_length") - shift
    # A null length skips empty strings. A filter would be pushed below the caller's aggregate.
    length = F.nullif(F.length("text"), F.lit(0))
    probes = (
        texts.withColumn(
            "_length", _explode_range(length - max_distance, length + max_distance)
        )
        .withColumn("_piece_no", _explode_range(0, max_distance))
        .withColumn("_shift", _explode_range(-segment_no, segment_no))
        .filter(
            (F.col("_length") > 0)
            & (F.abs(shift_from_end) <= max_distance - segment_no)
        )
        .withColumn("_piece", _piece("text", segment_count, shift))
    )
    return (
        skew_join(probes, segments, [*within, "_length", "_piece_no", "_piece"])
        .withColumn("distance", F.levenshtein("text", "target", max_distance))
        .filter("distance >= 0")
        .drop("_length", "_piece_no", "_piece", "_shift")
    )


def build_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Build edges (a, b) between `node` IDs to connect distinct normalized texts one edit apart.

    Two texts are one edit apart if and only if substituting or inserting one wildcard in each makes
    them equal. At most 37 normalized texts match a pattern, and each links only to the lowest ID.
    """
    prefix = F.substring("text", F.lit(1), F.col("at"))
    suffix = F.substr("text", F.col("at") + F.col("covered") + 1)
    # Hash the pattern to keep the shuffle size linear in the text length.
    pattern = F.unhex(F.md5(F.concat(prefix, F.lit("*"), suffix)))
    return (
        texts.withColumn("covered", _explode_range(0, 1))
        .withColumn("at", _explode_range(0, F.length("text") - F.col("covered")))
        .select(F.col("node").alias("a"), pattern.alias("pattern"))
        .select("a", F.min("a").over(Window.partitionBy("pattern")).alias("b"))
        .filter("a != b")
    )
