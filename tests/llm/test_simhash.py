"""SimHash fingerprints and near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from orderlake.llm import golay, queries
from orderlake.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_components,
)
from tests.comparison import assert_same_rows
from tests.llm.brute_force import hamming_groups, simhash
from tests.llm.corpora import ODD_IDS, ODD_TEXTS


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def expected_components(ids, texts):
    fingerprints = [simhash(text) for text in texts]
    groups = hamming_groups(set(fingerprints), 4)
    for doc_id, fingerprint in zip(ids, fingerprints):
        members = [
            member
            for member, other in zip(ids, fingerprints)
            if other in groups[fingerprint]
        ]
        yield doc_id, fingerprint, min(set(members) - {None}, default=None), len(
            members
        )


def test_sample_components_match_brute_force(spark, sample_tables, sample_rows):
    expected = expected_components(
        [row.doc_id for row in sample_rows], [row.text for row in sample_rows]
    )
    expected = [(doc_id, f"{bits:016x}", *group) for doc_id, bits, *group in expected]
    assert_same_rows(queries.simhash_components(spark, sample_tables), expected)


def test_golay_code_is_perfect_and_segments_have_one_or_six_indices():
    assert (np.bincount(golay.decode(np.arange(2**golay.SEGMENT_BITS))) == 2**11).all()
    assert set(
        (golay.nearby_indices(np.arange(0, 2**golay.SEGMENT_BITS, 997)) >= 0).sum(
            axis=1
        )
    ) == {1, 6}


@pytest.mark.parametrize("errors", [1, 2, 3, 4])
def test_fingerprints_share_a_key_for_every_bit_error_pattern(errors):
    patterns = np.array(
        [
            to_signed_int64(sum(1 << bit for bit in bits))
            for bits in combinations(range(64), errors)
        ]
    )
    for masks in np.array_split(patterns, errors**3):
        fingerprints = np.random.default_rng(len(masks)).integers(
            -(2**63), 2**63, len(masks)
        )
        left, right = (
            indices << 40 | keys
            for indices, keys in map(
                golay.fuzzy_keys, (fingerprints, fingerprints ^ masks)
            )
        )
        assert np.bincount(
            np.intersect1d(left, right, assume_unique=True) >> 40, minlength=len(masks)
        ).all()


def test_unrelated_fingerprints_rarely_share_a_key():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    _, key_counts = np.unique(golay.fuzzy_keys(fingerprints)[1], return_counts=True)
    assert (key_counts * (key_counts - 1)).sum() < 2e-7 * len(fingerprints) ** 2


@pytest.mark.parametrize("distance, slice_size", [(4, 8), (2, 1024)])
@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_groups_dense_clusters_and_chains_into_connected_components(
    spark, distance, slice_size
):
    rng = random.Random(0)

    def flip_bits(bits, count):
        return to_signed_int64(
            bits ^ sum(1 << bit for bit in rng.sample(range(64), count))
        )

    fingerprints = [flip_bits(-12345, rng.randint(1, 4)) for _ in range(150)]
    for _ in range(150):
        fingerprints.append(flip_bits(fingerprints[-1], rng.choice([2, 3, 4, 4, 4, 5])))
    result_df = group_fingerprints(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"),
        distance,
        slice_size,
    )
    groups = hamming_groups(set(fingerprints), distance)
    assert_same_rows(
        result_df,
        [(bits, min(group)) for bits, group in groups.items() if len(group) > 1],
    )


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    expected = [
        (doc_id, to_signed_int64(bits), *group)
        for doc_id, bits, *group in expected_components(ODD_IDS, ODD_TEXTS)
    ]
    assert_same_rows(near_duplicate_components(odd_docs), expected)
    assert near_duplicate_components(no_docs).isEmpty()


def test_deduplication_keeps_one_row_per_group(odd_docs):
    first_row_by_fingerprint = {
        simhash(row[1]): row for row in reversed(odd_docs.collect())
    }
    assert_same_rows(drop_near_duplicates(odd_docs), first_row_by_fingerprint.values())
