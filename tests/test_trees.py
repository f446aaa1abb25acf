from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.classifiers import DecisionTree, LinearSvm
from starsift.operators.sampling import Split
from starsift.plans import explain, training
from starsift.plans.scoring import score
from starsift.queries import inputs, trees
from starsift.sources.tables import Table
from tests import brute_force
from tests.brute_force import Features, presence_tree_accuracy
from tests.support import assert_same_rows, make_examples, collect_sorted_rows


def compute_rule_mask(rule: str, features: Features) -> np.ndarray:
    mask = np.ones(len(features.ids), bool)
    for condition in filter(None, rule.split(" AND ")):
        bucket, operator, threshold = re.fullmatch(
            r"b(\d+)(<=|>)([\d.]+)", condition
        ).groups()
        mask &= (features.column(int(bucket)) > float(threshold)) == (operator == ">")
    return mask


def test_tree_matches_hand_computed_nodes(spark, five_comments):
    nodes = explain.tree_nodes(spark, DecisionTree().fit(five_comments))
    expected = [
        (1, 7956, 0.346574, 5, 3, 1.0),
        (2, None, None, 3, 3, 1.0),
        (3, None, None, 2, 0, 0.0),
    ]
    assert_same_rows(collect_sorted_rows(nodes), expected, 1e-5)


def test_node_statistics_match_training_rows(spark, data):
    train = Features.of(brute_force.read_labelled_comments(data))
    nodes = {node.node_id: node for node in trees.tree_fit(spark, data).collect()}
    node_masks = {1: np.ones(len(train.ids), bool)}
    n_correct = 0
    for node_id, node in sorted(nodes.items()):
        labels = train.labels[node_masks[node_id]]
        assert (node.n_rows, node.n_positive, node.prediction) == (
            len(labels),
            labels.sum(),
            labels.mean() > 0.5,
        )
        if node.bucket is None:
            n_correct += (labels == node.prediction).sum()
            continue
        right = train.column(node.bucket) > node.threshold
        node_masks |= {
            2 * node_id: node_masks[node_id] & ~right,
            2 * node_id + 1: node_masks[node_id] & right,
        }
        assert train.labels[node_masks[2 * node_id]].mean() != labels.mean()
    assert set(node_masks) == set(nodes) and max(nodes) < 2**6
    assert n_correct / len(train.ids) == pytest.approx(
        presence_tree_accuracy(train, train, 5)
    )


def test_every_comment_matches_exactly_one_rule(spark, data):
    train, test = brute_force.build_holdout_features(data)
    rules = trees.tree_rules(spark, data).collect()
    assert (sum(compute_rule_mask(rule.rule_text, test) for rule in rules) == 1).all()
    for rule in rules:
        y_train, y_test = (
            split.labels[compute_rule_mask(rule.rule_text, split)]
            for split in (train, test)
        )
        assert rule[1:] == (
            len(y_train),
            len(y_test),
            y_train.mean() > 0.5,
            (y_test != rule.prediction).sum(),
        )


def test_holdout_accuracy_matches_reference_tree(spark, data):
    train, test = brute_force.build_holdout_features(data)
    rows = trees.tree_holdout(spark, data).collect()
    assert {row.doc_id: row.label for row in rows} == dict(zip(test.ids, test.labels))
    accuracy = np.mean([row.label == row.prediction for row in rows])
    assert accuracy == pytest.approx(presence_tree_accuracy(train, test, 5))


def test_depth_sweep_matches_reference_tree_at_each_depth(spark, data):
    train, test = brute_force.build_holdout_features(data)
    expected = [
        (
            depth,
            len(train.ids),
            len(test.ids),
            *(presence_tree_accuracy(train, split, depth) for split in (train, test)),
        )
        for depth in range(1, 9)
    ]
    assert_same_rows(collect_sorted_rows(trees.tree_depth_sweep(spark, data)), expected)


def test_indexed_holdout_decodes_to_the_original_labels(spark, shop_data):
    train, test = brute_force.build_holdout_features(shop_data)
    rows = trees.tree_indexed_holdout(spark, shop_data).collect()
    assert {row.doc_id: row.label for row in rows} == dict(zip(test.ids, test.labels))
    assert {(row.label, row.label_index) for row in rows} == {(1.0, 0), (0.0, 1)}
    assert (
        np.mean([row.label == row.predicted_label for row in rows])
        >= presence_tree_accuracy(train, test, 5) - 0.02
    )


def test_indexed_tree_writes_rules_and_keeps_unseen_values(spark, tmp_path):
    train = make_examples(
        spark, [("bad bad x", 7), ("bad bad y", 7), ("x", 9), ("y", 9), ("x y", 9)]
    )
    test = make_examples(spark, [("bad", 7), ("bad bad bad", 7), ("z", 9), ("x", 3)])
    result = training.train_indexed_tree(Split(train, test), tmp_path)
    predictions = result.predictions.select("doc_id", "label_index", "prediction")
    assert collect_sorted_rows(predictions) == [
        (1, 1, 7.0),
        (2, 1, 7.0),
        (3, 0, 9.0),
        (4, 2, 9.0),
    ]
    assert result.metrics.first().test_error == 0.25
    rules = Table(spark, tmp_path / "rules").read()
    assert collect_sorted_rows(rules) == [
        ("b7956 in {0}", 3, 2, 9.0, 1),
        ("b7956 not in {0}", 2, 2, 7.0, 0),
    ]


def test_higher_max_bins_separates_three_classes_by_token_count(spark):
    labelled_rows = [
        (["", ""], "none"),
        ("so", "some"),
        ("so so", "some"),
        ("so so so", "many"),
    ]
    comments = make_examples(spark, labelled_rows, label_type="STRING")
    for max_bins, expected_errors in [(2, 1), (32, 0)]:
        predictions = score(
            comments,
            DecisionTree(max_bins=max_bins).fit(comments),
            ["label", "prediction"],
        )
        assert predictions.filter("label <> prediction").count() == expected_errors


def test_no_split_without_gain(spark, one_label_data):
    no_gain_df = make_examples(spark, [("a", 0), ("a", 1), ("b", 0), ("b", 1)])
    assert collect_sorted_rows(
        explain.tree_nodes(spark, DecisionTree().fit(no_gain_df))
    ) == [(1, None, None, 4, 2, 0.0)]
    (root_rule,) = trees.tree_rules(spark, one_label_data).collect()
    assert (root_rule.rule_text, root_rule.prediction, root_rule.n_errors) == (
        "",
        1.0,
        0,
    )


def test_reloaded_tree_assigns_new_comments_to_expected_leaves(spark, odd_data):
    idf = Features.of(brute_force.read_labelled_comments(odd_data)).idf
    features = Features.of(brute_force.read(odd_data, "new_comments"), idf=idf)
    nodes = {node.node_id: node for node in trees.tree_fit(spark, odd_data).collect()}
    leaves = np.ones(len(features.ids), int)
    for node_id, node in sorted(nodes.items()):
        if node.bucket is not None:
            leaves = np.where(
                leaves == node_id,
                2 * node_id + (features.column(node.bucket) > node.threshold),
                leaves,
            )
    expected = [
        (doc_id, leaf, nodes[leaf].prediction)
        for doc_id, leaf in zip(features.ids, leaves.tolist())
    ]
    assert_same_rows(
        collect_sorted_rows(trees.tree_train_save_score(spark, odd_data)), expected
    )


def test_long_document_accuracy_matches_reference_tree(spark, shop_data):
    result = trees.tree_holdout_documents(spark, shop_data).first()
    assert result.n_test == 127 and result.accuracy > 107 / 127
    train_rows, test_rows = brute_force.split(
        brute_force.read_labelled_documents(shop_data)
    )
    train = Features.of(train_rows)
    assert result.accuracy == pytest.approx(
        presence_tree_accuracy(train, Features.of(test_rows, idf=train.idf), 5)
    )


def test_no_split_on_token_present_in_every_comment(spark, shop_data):
    small_df = make_examples(
        spark,
        [
            ("x x good", 1),
            ("x x good", 1),
            ("x x fine", 1),
            ("x bad", 0),
            ("x poor", 0),
        ],
    )
    full_stops = F.expr("array_repeat('。', 1 + int(label = 1 AND doc_id % 10 > 0))")
    large_df = inputs.read_examples(spark, shop_data).withColumn(
        "words", F.concat(F.coalesce("words", F.array()), full_stops)
    )
    for comments, min_accuracy in [(small_df, 1), (large_df, 0.78)]:
        tree = DecisionTree(max_bins=32).fit(comments)
        scored_rows = score(comments, tree, ["leaf", "label", "prediction"]).collect()
        leaf_counts = {
            (leaf, label): n
            for leaf in tree.leaves()
            for label, n in enumerate(tree.nodes[leaf].class_counts)
        }
        assert Counter(row[:2] for row in scored_rows) == Counter(leaf_counts)
        assert (
            np.mean([row.label == row.prediction for row in scored_rows])
            >= min_accuracy
        )


def test_learned_thresholds_and_importances(spark, data):
    train = Features.of(brute_force.read_labelled_documents(data))
    thresholds = brute_force.median_thresholds(train)
    nodes = brute_force.threshold_tree(train, thresholds).values()
    buckets, gains = zip(*((bucket, gain * n) for bucket, gain, n, _ in nodes if gain))
    columns = [
        thresholds,
        np.bincount(buckets, minlength=10_000),
        np.bincount(buckets, gains, 10_000) / sum(gains),
    ]
    expected = zip(range(10_000), *(column.tolist() for column in columns))
    assert_same_rows(
        collect_sorted_rows(trees.tree_learned_thresholds(spark, data)), expected
    )


def test_probabilities_match_leaf_class_proportions(spark, data):
    train, test = brute_force.build_holdout_features(data)
    thresholds, leaves = brute_force.median_thresholds(train), np.ones(
        len(test.ids), int
    )
    nodes = brute_force.threshold_tree(train, thresholds)
    for node_id, (bucket, *_) in nodes.items():
        if bucket is not None:
            leaves = np.where(
                leaves == node_id,
                2 * node_id + (test.column(bucket) > thresholds[bucket]),
                leaves,
            )
    leaf_counts = [nodes[leaf][2:] for leaf in leaves]
    auc = brute_force.auc(
        test.labels, [1e6 * n_positive / n for n, n_positive in leaf_counts]
    )
    expected = [
        (
            doc_id,
            label,
            n - n_positive,
            n_positive,
            n_positive / n,
            float(2 * n_positive > n),
            auc,
        )
        for doc_id, label, (n, n_positive) in zip(test.ids, test.labels, leaf_counts)
    ]
    assert_same_rows(
        collect_sorted_rows(trees.tree_probabilities(spark, data)), expected
    )


def test_probabilities_and_thresholds_on_single_class_or_empty_input(
    spark, one_label_data, empty_data
):
    assert {
        row[-3:] for row in trees.tree_probabilities(spark, one_label_data).collect()
    } == {(1.0, 1.0, None)}
    assert trees.tree_probabilities(spark, empty_data).count() == 0
    assert {
        row[1:] for row in trees.tree_learned_thresholds(spark, empty_data).collect()
    } == {(0, 0, 0)}


def test_idf_scope_comparison(spark, odd_data):
    train, test = brute_force.build_holdout_features(odd_data)
    test_with_batch_idf = Features.of(
        brute_force.split(brute_force.read_labelled_comments(odd_data))[1]
    )
    svm = LinearSvm().fit(inputs.split_holdout(spark, odd_data).train)
    rules = trees.tree_rules(spark, odd_data).collect()
    expected = {}
    for scope, split in [("training", test), ("batch", test_with_batch_idf)]:
        expected["nb", scope] = brute_force.naive_bayes_accuracy(train, split)
        expected["svm", scope] = np.mean(
            (split.times(svm.coefficients) + svm.intercept > 0) == split.labels
        )
        expected["tree", scope] = np.mean(
            sum(compute_rule_mask(r.rule_text, split) * r.prediction for r in rules)
            == split.labels
        )
    rows = trees.idf_scope_comparison(spark, odd_data).collect()
    assert {
        (row.classifier, row.idf_scope): row.accuracy for row in rows
    } == pytest.approx(expected)


def test_classifier_comparison(spark, shop_data):
    train, test = brute_force.build_holdout_features(shop_data)
    accuracy = {
        row.classifier: row.accuracy
        for row in trees.classifier_comparison(spark, shop_data).collect()
    }
    assert accuracy.pop("svm") >= accuracy["nb"] - 0.05
    expected = {
        "majority": test.labels.mean(),
        "nb": brute_force.naive_bayes_accuracy(train, test),
        "tree": presence_tree_accuracy(train, test, 5),
    }
    assert accuracy == pytest.approx(expected)
    assert accuracy["tree"] > accuracy["majority"]
