"""Single-machine reference implementations used to verify the library's results."""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow.parquet as pq

_MASK = 0xFFFFFFFF


@cache
def murmur3(token: str) -> int:
    def rotate_left(value, bits):
        return (value << bits | value >> 32 - bits) & _MASK

    data, h = token.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        h ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & _MASK, 15)
            * 0x1B873593
            & _MASK
        )
        if len(block) == 4:
            h = (rotate_left(h, 13) * 5 + 0xE6546B64) & _MASK
    h ^= len(data)
    h = (h ^ h >> 16) * 0x85EBCA6B & _MASK
    h = (h ^ h >> 13) * 0xC2B2AE35 & _MASK
    h ^= h >> 16
    return h - (h >> 31 << 32)


def tokens(words) -> list[str]:
    text = " ".join(word for word in words or [] if word is not None).lower()
    parts = re.split(r"[ \t\n\x0b\f\r]", text)
    while text and parts and not parts[-1]:
        parts.pop()
    return parts


def parse_line(line: str) -> tuple[str | None, int | None, int | None]:
    """Parse an export line into ``(reject_reason, None, None)`` or, if valid, ``(None, doc_id, word_count)``."""

    def reject_constant(constant):
        raise ValueError(constant)

    if not line.strip(" \t\n\x0b\f\r"):
        return "blank", None, None
    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        value = None
    if not isinstance(value, dict):
        return "not_object", None, None
    doc_id = value.get("doc_id")
    words = value.get("words")
    if type(doc_id) is not int or not -(2**63) <= doc_id < 2**63:
        return "bad_id", None, None
    if not isinstance(words, list | None):
        return "bad_words", None, None
    return None, doc_id, sum(word is not None for word in words or [])


def digest(doc_id) -> str:
    return hashlib.md5(f"42:{doc_id}".encode()).hexdigest()


def read(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_labelled_comments(data_dir: str, table: str = "train_comments") -> list[dict]:
    return [row for row in read(data_dir, table) if row["classify"] in (0, 1)]


def read_labelled_documents(data_dir: str) -> list[dict]:
    """Read documents with a quality label of 0 or 1 and map them to the comment schema."""
    quality = {row["doc_id"]: row["quality"] for row in read(data_dir, "labels")}
    return [
        row
        | {
            "words": re.findall(r"\S+", row["text"] or "", re.ASCII),
            "classify": quality[row["doc_id"]],
        }
        for row in read(data_dir, "documents")
        if quality.get(row["doc_id"]) in (0, 1)
    ]


def split(rows: list[dict]) -> tuple[list[dict], list[dict]]:
    splits = [], []
    for row in rows:
        splits[int(digest(row["doc_id"])[:8], 16) % 10_000 >= 7_000].append(row)
    return splits


@dataclass
class Features:
    """TF-IDF features as a sparse matrix in coordinate (COO) format."""

    ids: list
    labels: np.ndarray
    row: np.ndarray
    bucket: np.ndarray
    value: np.ndarray
    idf: np.ndarray

    @classmethod
    def of(
        cls, rows: list[dict], width: int = 10_000, idf: np.ndarray | None = None
    ) -> Features:
        counts = Counter(
            (i, murmur3(token) % width)
            for i, row in enumerate(rows)
            for token in tokens(row["words"])
        )
        row, bucket = np.array(list(counts), dtype=int).reshape(-1, 2).T
        if idf is None:
            idf = np.log((len(rows) + 1) / (np.bincount(bucket, minlength=width) + 1))
        labels = np.array([row["classify"] for row in rows], dtype=float)
        return cls(
            [row["doc_id"] for row in rows],
            labels,
            row,
            bucket,
            list(counts.values()) * idf[bucket],
            idf,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.row, self.value * np.asarray(weights)[self.bucket], len(self.ids)
        )

    def sum_rows(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        return np.bincount(
            self.bucket, self.value**power * row_weights[self.row], len(self.idf)
        )

    def column(self, bucket: int) -> np.ndarray:
        return self.times(np.arange(len(self.idf)) == bucket)

    def variance(self) -> np.ndarray:
        ones, n = np.ones(len(self.ids)), len(self.ids)
        return np.maximum(self.sum_rows(ones, 2) - self.sum_rows(ones) ** 2 / n, 0) / (
            n - 1
        )


def build_holdout_features(data_dir: str) -> tuple[Features, Features]:
    train_rows, test_rows = split(read_labelled_comments(data_dir))
    train = Features.of(train_rows)
    return train, Features.of(test_rows, idf=train.idf)


def naive_bayes_accuracy(train: Features, test: Features) -> float:
    scores = []
    for label in (0, 1):
        sums = train.sum_rows(train.labels == label) + 1
        scores.append(
            np.log((train.labels == label).sum() + 1)
            + test.times(np.log(sums / sums.sum()))
        )
    return np.mean((scores[1] > scores[0]) == test.labels)


def presence_tree_accuracy(train: Features, test: Features, max_depth: int) -> float:
    """Recursively fit a greedy Gini tree on bucket presence and return its test accuracy."""

    def count_correct(
        train_mask: np.ndarray, test_mask: np.ndarray, depth_left: int
    ) -> int:
        n = train_mask.sum()
        positives = train.labels[train_mask].sum()
        if depth_left and 0 < positives < n:
            n_present = train.sum_rows(train_mask, 0)
            present_positives = train.sum_rows(train_mask * train.labels, 0)
            child_counts = [
                (n_present, present_positives),
                (n - n_present, positives - present_positives),
            ]
            impurity = sum(
                p * (size - p) / np.maximum(size, 1) for size, p in child_counts
            ).round(9)
            if impurity.min() < positives * (n - positives) / n - 1e-8:
                train_present, test_present = (
                    features.column(impurity.argmin()) > 0 for features in (train, test)
                )
                return count_correct(
                    train_mask & train_present, test_mask & test_present, depth_left - 1
                ) + count_correct(
                    train_mask & ~train_present,
                    test_mask & ~test_present,
                    depth_left - 1,
                )
        return (test.labels[test_mask] == (2 * positives > n)).sum()

    return count_correct(
        np.ones(len(train.ids), bool), np.ones(len(test.ids), bool), max_depth
    ) / len(test.ids)


def median_thresholds(train: Features) -> np.ndarray:
    """Return the training value per bucket that splits the rows most evenly, preferring the larger on ties."""
    thresholds = np.zeros(len(train.idf))
    n = len(train.ids)
    for bucket in np.flatnonzero(np.bincount(train.bucket) > n / 3):
        column = train.column(bucket)
        thresholds[bucket] = min(
            set(column),
            key=lambda value: (abs(2 * (column <= value).sum() - n), -value),
        )
    return thresholds


def threshold_tree(
    train: Features, thresholds: np.ndarray, max_depth: int = 5
) -> dict[int, tuple]:
    """Fit a tree and return ``{node_id: (bucket or None, gain, n_rows, n_positive)}`` in preorder."""
    binarised = replace(train, value=1.0 * (train.value > thresholds[train.bucket]))

    def impurity(size, positives):
        return 2 * positives * (size - positives) / np.maximum(size, 1)

    def build_subtree(node_id: int, mask: np.ndarray) -> dict[int, tuple]:
        n = int(mask.sum())
        p = int(train.labels[mask].sum())
        right_n = binarised.sum_rows(mask)
        right_p = binarised.sum_rows(mask * train.labels)
        gains = (
            impurity(n, p)
            - impurity(right_n, right_p)
            - impurity(n - right_n, p - right_p)
        ) / n
        bucket = gains.round(9).argmax()
        if node_id >> max_depth or gains[bucket].round(9) <= 0:
            return {node_id: (None, 0, n, p)}
        goes_right = binarised.column(bucket) > 0
        children = build_subtree(2 * node_id, mask & ~goes_right) | build_subtree(
            2 * node_id + 1, mask & goes_right
        )
        return {node_id: (bucket, gains[bucket], n, p)} | children

    return build_subtree(1, np.ones(len(train.ids), bool))


def svm_objective(
    train: Features, weights: np.ndarray, intercept: float, reg_param: float = 0.1
) -> float:
    hinge = np.maximum(
        0, 1 - (2 * train.labels - 1) * (train.times(weights) + intercept)
    )
    return hinge.mean() + reg_param / 2 * (weights**2 * train.variance()).sum()


def svm_lower_bound(
    train: Features, reg_param: float = 0.1, n_iter: int = 1_500
) -> float:
    """Compute a lower bound on the SVM objective by accelerated projected gradient ascent on the dual problem."""
    signs = 2 * train.labels - 1
    n = len(train.ids)
    variance = train.variance()
    scale = np.divide(
        1, reg_param * n * variance, out=np.zeros_like(variance), where=variance > 0
    )

    def compute_margins(alpha: np.ndarray) -> np.ndarray:
        return signs * train.times(scale * train.sum_rows(alpha * signs))

    def project_to_feasible_set(alpha: np.ndarray) -> np.ndarray:
        low = -np.abs(alpha).max() - 1
        high = np.abs(alpha).max() + 1
        for _ in range(45):
            shift = (low + high) / 2
            low, high = (
                (shift, high)
                if signs @ np.clip(alpha - shift * signs, 0, 1) > 0
                else (low, shift)
            )
        return np.clip(alpha - shift * signs, 0, 1)

    eigenvector = np.ones(n)
    for _ in range(30):
        eigenvector = compute_margins(eigenvector / np.linalg.norm(eigenvector))
    step_size = 0.9 / np.linalg.norm(eigenvector)
    alpha = lookahead = np.zeros(n)
    for k in range(n_iter):
        prev_alpha, alpha = alpha, project_to_feasible_set(
            lookahead + step_size * (1 - compute_margins(lookahead))
        )
        lookahead = alpha + k / (k + 3) * (alpha - prev_alpha)
    return (alpha.sum() - alpha @ compute_margins(alpha) / 2) / n


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.round(scores, 6)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
