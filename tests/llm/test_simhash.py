"""Tests for SimHash fingerprints, covering masks and grouping against brute-force references."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    create_edge_case_documents,
    make_edge_case_rows,
    table,
)
from tests.support.tables import assert_rows_equal
from tripledger.llm import simhash
from tripledger.llm.components import find_connected_components


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(1, len(words) - 2)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), seed=42)
        for i in shingle_starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def compute_reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(members) for node, members in components.items()}


def compute_reference_groups(fingerprints):
    pairs = itertools.combinations(fingerprints.items(), 2)
    edges = ((a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= 3)
    return compute_reference_components(fingerprints, edges)


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "A\x0bb\x1cc\xa0d É",
        "x y z x y z x",
        TextGenerator(1).text(),
    ]
    rows = (
        create_documents_df(spark, texts)
        .select("doc_id", simhash.fingerprint())
        .collect()
    )
    assert [value % 2**64 for _, value in sorted(rows)] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = simhash.build_covering_masks(radius)
    for bits in itertools.combinations(
        [1 << position for position in range(64)], radius
    ):
        assert not all(mask & sum(bits) for mask in masks)


def test_second_level_masks_leave_at_most_16_bits_unmasked():
    for mask in simhash.build_covering_masks(3):
        secondary_masks = simhash.build_covering_masks(3, within=~mask)
        assert (
            min((mask | secondary).bit_count() for secondary in secondary_masks) >= 48
        )


def test_grouping_matches_reference_for_chains_skewed_buckets_and_duplicates(spark):
    rng = random.Random(1)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    values = [0, 7, 2**64 - 1]
    values += [flip_random_bits(centre, rng.randint(0, 5)) for _ in range(500)] + [
        centre
    ] * 400
    for _ in range(400):
        values.append(flip_random_bits(values[-1], rng.choice([3, 3, 3, 4])))
    rng.shuffle(values)
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = table(
        spark, "doc_id long, fingerprint long", enumerate(signed_values)
    )

    actual_df = simhash.group_fingerprints(fingerprints_df, bucket_limit=8).drop(
        "fingerprint"
    )
    assert_rows_equal(
        actual_df, compute_reference_groups(dict(enumerate(values))).items()
    )


def test_connected_components_match_reference_across_many_tasks(spark):
    ids = random.Random(2).sample(range(-500, 500), 400)
    chain = itertools.pairwise(ids[:150])
    star = ((ids[150], leaf) for leaf in ids[151:300])
    edges = [*chain, *star, *zip(ids[300::2], ids[301::2])]
    actual_df = find_connected_components(
        table(spark, "a long, b long", edges), links_per_task=60
    )
    assert_rows_equal(actual_df, compute_reference_components(ids, edges).items())


def test_groups_and_deduplicates_edge_case_rows(spark):
    documents_df = create_edge_case_documents(spark)
    groups = compute_reference_groups(
        {doc_id: plain_fingerprint(text) for doc_id, text in make_edge_case_rows()}
    )
    assert groups[2] == groups[1] == 0 and groups[4] == -(2**62)
    actual_df = simhash.near_duplicates(documents_df).drop("fingerprint")
    assert_rows_equal(
        actual_df, [(doc_id, groups[doc_id]) for doc_id, _ in make_edge_case_rows()]
    )

    deduplicated_df = simhash.drop_near_duplicates(documents_df.union(documents_df))
    assert deduplicated_df.columns == documents_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in set(groups.values())]
    )


def test_null_ids_and_empty_input_produce_no_groups(spark):
    null_id_df = create_documents_df(spark, [""]).withColumn(
        "doc_id", F.lit(None).cast("long")
    )
    assert_rows_equal(simhash.near_duplicates(null_id_df), [(None, 0, None)])
    assert simhash.near_duplicates(create_documents_df(spark, [])).collect() == []
