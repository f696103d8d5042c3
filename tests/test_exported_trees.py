"""Validate the exported trees with a traversal that is independent of the library code."""

import numpy as np
import pandas as pd
import pytest

from riskledger.queries.models import export_boosted_trees
from tests.comparison import pairwise_auc


def traverse_tree(tree, accounts, node_no, node_mask):
    """Yield every node of a tree with a mask of the accounts that reach it."""
    node = tree[node_no]
    yield node, node_mask
    if pd.notna(node.feature):
        goes_left = accounts[node.feature].to_numpy() <= node.threshold
        yield from traverse_tree(tree, accounts, node.left_node, node_mask & goes_left)
        yield from traverse_tree(
            tree, accounts, node.right_node, node_mask & ~goes_left
        )


def test_each_tree_matches_newton_step_with_shrinkage(spark, medium_tables):
    exported = export_boosted_trees(spark, medium_tables).toPandas()
    accounts = (
        pd.read_parquet(f"{medium_tables}/train_features.parquet")
        .fillna(0)
        .sort_values("acct")
    )
    is_holdout = (accounts.groupby("label").cumcount() % 5 == 4).to_numpy()
    labels = accounts.label.to_numpy()
    weights = np.where(labels == 1, 1, 0.3) * ~is_holdout
    margins = np.zeros(len(labels))
    valid_aucs = []

    for tree_no, nodes in exported.groupby("tree_no"):
        probs = 1 / (1 + np.exp(-margins))
        tree = {node.node_no: node for node in nodes.itertuples()}
        visited = list(traverse_tree(tree, accounts, 1, np.ones(len(labels), bool)))
        assert len(visited) == len(nodes) < 128
        for node, node_mask in visited:
            assert node.train_rows == (node_mask & ~is_holdout).sum() >= 40
            if pd.isna(node.feature):
                leaf_weights = weights * node_mask
                newton_step = (
                    0.03
                    * leaf_weights
                    @ (labels - probs)
                    / (1 + leaf_weights @ (probs * (1 - probs)))
                )
                expected = (
                    newton_step
                    if tree_no
                    else np.log(leaf_weights @ labels / (leaf_weights @ (1 - labels)))
                )
                assert node.leaf_value == pytest.approx(expected, abs=1e-9)
                margins = margins + node.leaf_value * node_mask
        valid_aucs.append(pairwise_auc(labels[is_holdout], margins[is_holdout]))

    best_round = 1 + np.argmax(np.round(valid_aucs[1:], 12))
    assert list(exported.groupby("tree_no").valid_auc.first()) == pytest.approx(
        valid_aucs
    )
    assert exported.tree_no.max() == best_round + 100
    assert list(exported.kept) == list(exported.tree_no <= best_round)


def test_single_class_input_exports_no_rows(spark, medium_tables, tmp_path):
    accounts = pd.read_parquet(f"{medium_tables}/train_features.parquet")
    accounts[accounts.label == 0].to_parquet(
        tmp_path / "train_features.parquet", index=False
    )
    assert export_boosted_trees(spark, str(tmp_path)).collect() == []
