"""Test nearest-neighbour account search against brute-force pairwise distances."""

import numpy as np
import pytest

from riskledger.operators.neighbours import find_nearest_accounts
from riskledger.queries import scaling
from riskledger.small_tables import create_small_dataframe
from tests.comparison import rows
from tests.event_log import counted_rows

SCHEMA = "acct string, vector array<double>"


@pytest.fixture(scope="module")
def sides(spark, medium_tables):
    scaled = scaling.scale_features(spark, medium_tables).toPandas().set_index("acct")
    features = scaled.drop(columns=["side", "label", "is_unlabeled"]).fillna(0)
    train_std = features[scaled.side == "train"].std(ddof=0)
    vectors = (features / train_std).loc[:, train_std > 0]
    return (
        vectors[scaled.side == "predict"],
        vectors[scaled.label == 1],
        vectors[scaled.side == "train"],
    )


def compute_knn_distances(accounts, candidates):
    distances = (
        np.linalg.norm(candidates[candidates.index != acct] - query_vector, axis=1)
        for acct, query_vector in accounts.iterrows()
    )
    return {acct: np.sort(row)[:5] for acct, row in zip(accounts.index, distances)}


def test_search_is_exact_for_small_candidate_set(spark, medium_tables, sides):
    predict, alerted, _ = sides
    exact_distances = compute_knn_distances(predict, alerted)
    matches = rows(scaling.similar_alerted_accounts(spark, medium_tables))
    assert len(matches) == 5 * len(predict)
    for acct, rank, neighbour, distance in matches:
        assert distance == pytest.approx(exact_distances[acct][rank - 1], abs=1e-9)
        assert distance == pytest.approx(
            np.linalg.norm(predict.loc[acct] - alerted.loc[neighbour]), abs=1e-9
        )


def test_search_is_near_exact_with_many_cells_and_blocks(spark, sides):
    predict, _, train = sides
    tables = [
        create_small_dataframe(
            spark, zip(split.index, split.to_numpy().tolist()), SCHEMA
        )
        for split in (predict, train)
    ]
    exact_distances = compute_knn_distances(predict, train)
    matches = rows(find_nearest_accounts(*tables, 5, cell_size=16, block_size=50))
    assert len(matches) == 5 * len(predict)
    assert (
        np.mean(
            [
                distance <= 1.05 * exact_distances[acct][rank - 1] + 1e-6
                for acct, rank, _, distance in matches
            ]
        )
        > 0.97
    )


def test_search_is_exact_for_large_candidate_set(spark):
    vectors = np.random.default_rng(1).normal(size=(10_000, 20))
    account_rows = [(str(i), vector) for i, vector in enumerate(vectors.tolist())]
    matches = rows(
        find_nearest_accounts(
            create_small_dataframe(spark, account_rows[:200], SCHEMA),
            create_small_dataframe(spark, account_rows, SCHEMA),
            5,
        )
    )
    nearest_indices = (
        np.argsort(np.linalg.norm(vectors - query_vector, axis=1))[1:6]
        for query_vector in vectors[:200]
    )
    expected = {
        (str(acct), str(neighbour)): rank
        for acct, row in enumerate(nearest_indices)
        for rank, neighbour in enumerate(row, 1)
    }
    assert (
        sum((acct, neighbour) in expected for acct, _, neighbour, _ in matches)
        == len(matches)
        == 1_000
    )
    assert {(acct, neighbour): rank for acct, rank, neighbour, _ in matches} == expected


def test_handles_fewer_than_k_candidates(spark):
    accounts_df = create_small_dataframe(
        spark, [("a", [0.0, 0.0]), ("b", [3.0, 4.0])], SCHEMA
    )
    assert rows(find_nearest_accounts(accounts_df, accounts_df, 5)) == [
        ("a", 1, "b", 5),
        ("b", 1, "a", 5),
    ]
    assert rows(find_nearest_accounts(accounts_df, accounts_df.limit(0), 5)) == []


def test_accounts_are_not_shuffled_once_per_cell(spark, tmp_path):
    vectors = np.random.default_rng(2).normal(size=(1_000, 20))
    accounts_df = create_small_dataframe(
        spark, [(str(i), vector) for i, vector in enumerate(vectors.tolist())], SCHEMA
    )
    with counted_rows(spark, tmp_path / "events") as counts:
        assert (
            len(rows(find_nearest_accounts(accounts_df, accounts_df, 5, cell_size=16)))
            == 5_000
        )
    assert counts["shuffled"] < 20_000


def test_duplicate_vectors_and_ties_across_blocks_do_not_drop_matches(spark):
    vectors = np.random.default_rng(3).integers(0, 7, size=(600, 3)).astype(float)
    accounts_df = create_small_dataframe(
        spark, [(str(i), vector) for i, vector in enumerate(vectors.tolist())], SCHEMA
    )
    matches = rows(
        find_nearest_accounts(accounts_df, accounts_df, 5, cell_size=16, block_size=250)
    )
    exact_distances = np.sort(np.linalg.norm(vectors[:, None] - vectors, axis=2))
    assert (
        len(
            {
                (acct, neighbour)
                for acct, _, neighbour, _ in matches
                if acct != neighbour
            }
        )
        == len(matches)
        == 3_000
    )
    assert all(
        distance == exact_distances[int(acct), rank]
        for acct, rank, _, distance in matches
    )
