"""Brute-force reference implementations of selected operators, used to compute expected test results."""

import math
from collections import defaultdict
from hashlib import sha256
from itertools import count

import numpy as np

from crmweave.llm.fingerprints import probe_bins, splitmix64
from crmweave.llm.robust import chi_square_cdf, chi_square_quantile


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(doc: dict) -> str:
    values = (doc[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return hashed(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def _nulls_first(value):
    return (value is not None, value.encode() if isinstance(value, str) else value or 0)


def merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root of the given nodes and an inclusion proof for each node."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, pos in zip(proofs, positions):
            start = pos - pos % arity
            proof.append(
                {
                    "before": "".join(nodes[start:pos]),
                    "after": "".join(nodes[pos + 1 : start + arity]),
                }
            )
        nodes = [
            hashed(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [pos // arity for pos in positions]
    return nodes[0], proofs


def manifest_proofs(docs: list[dict], arity: int = 3) -> list[dict]:
    by_source = defaultdict(list)
    for doc in sorted(
        docs,
        key=lambda doc: (
            _nulls_first(doc["source"]),
            _nulls_first(doc["doc_id"]),
            leaf_hash(doc),
        ),
    ):
        by_source[doc["source"]].append(doc)
    trees = [
        merkle_tree([leaf_hash(doc) for doc in source_docs], arity)
        for source_docs in by_source.values()
    ]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        {
            "doc_id": doc["doc_id"],
            "leaf": leaf_hash(doc),
            "subroot": subroot,
            "root": root,
            "proof": proof + subroot_proof,
        }
        for source_docs, (subroot, proofs), subroot_proof in zip(
            by_source.values(), trees, subroot_proofs
        )
        for doc, proof in zip(source_docs, proofs)
    ]


def root_from_proof(node_hash: str, proof: list[dict]) -> str:
    for step in proof:
        node_hash = hashed(step["before"], node_hash, step["after"])
    return node_hash


def trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[dict]:
    """Return the prefix trie nodes for conversations given as lists of (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for prefix in filter(None, ids_by_prefix):
        children[prefix[:-1]].append(prefix)

    def collect_subtree(prefix):
        return [
            prefix,
            *(
                descendant
                for child in children[prefix]
                for descendant in collect_subtree(child)
            ),
        ]

    return [
        {
            "conv_id": ids[0],
            "depth": len(prefix),
            "parent_conv_id": ids_by_prefix[prefix[:-1]][0] if prefix else None,
            "n_convs": len(ids),
            "n_children": len(children[prefix]),
            "n_leaves": sum(not children[node] for node in collect_subtree(prefix)),
            "saved_tokens": sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
                for node in collect_subtree(prefix)
                if node
            ),
            "ends_sha256": hashed(
                ",".join(
                    str(key) for key in ids if len(conversations[key]) == len(prefix)
                )
            ),
        }
        for prefix, ids in ids_by_prefix.items()
    ]


def one_permutation_values(
    shingles: list[int], num_bins: int, num_bits: int
) -> list[int]:
    """Return the b-bit one-permutation MinHash signature, densifying each empty bin by probing for a non-empty one."""
    width, min_hashes = 2**64 // num_bins, {}
    for shingle in shingles:
        min_hashes[shingle // width] = min(
            shingle, min_hashes.get(shingle // width, shingle)
        )

    def get_bin_value(bin_index: int) -> int:
        if bin_index in min_hashes:
            return min_hashes[bin_index]
        probes = (
            int(probe_bins(num_bins, np.array([bin_index]), attempt)[0])
            for attempt in count(1)
        )
        source_hash = min_hashes[
            next(probed_bin for probed_bin in probes if probed_bin in min_hashes)
        ]
        return int(
            splitmix64(np.array([source_hash ^ bin_index * width], np.uint64))[0]
        )

    return [get_bin_value(bin_index) % 2**num_bits for bin_index in range(num_bins)]


def shingle_set(text: str, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct word shingles of a text as unhashed tuples."""
    words = text.encode().lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def robust_distances(points, config):
    """Return squared Mahalanobis distances from a reweighted minimum covariance determinant fit with random restarts."""
    (num_points, num_dims), rng = points.shape, np.random.default_rng(0)
    consistency_factor = config.support / chi_square_cdf(
        chi_square_quantile(config.support, num_dims), num_dims + 2
    )

    def evaluate_subset(rows, factor):
        covariance = factor * np.cov(points[rows].T, bias=True)
        regularized_diagonal = covariance.diagonal() * (
            1 + num_dims / (config.max_condition - 1)
        )
        np.fill_diagonal(
            covariance,
            np.maximum(regularized_diagonal, np.square(list(config.floors.values()))),
        )
        centered = points - points[rows].mean(axis=0)
        return np.linalg.det(covariance), (
            centered @ np.linalg.inv(covariance) * centered
        ).sum(axis=1)

    def run_concentration_steps(rows):
        for _ in range(30):
            determinant, distances = evaluate_subset(rows, consistency_factor)
            rows = distances.argsort()[: math.ceil(config.support * num_points)]
        return determinant, distances

    _, raw_distances = min(
        (
            run_concentration_steps(rng.choice(num_points, 2 * num_dims))
            for _ in range(50)
        ),
        key=lambda result: result[0],
    )
    return evaluate_subset(raw_distances <= chi_square_quantile(0.999, num_dims), 1)[1]


def _fit_logistic(features, targets, weights, penalty):
    """Fit a ridge logistic regression (intercept last) by Newton's method and return a log-odds predictor."""
    design = np.c_[features, np.ones(len(features))]
    ridge = np.r_[np.full(features.shape[1], penalty), 1e-3]
    coefs = np.zeros(len(ridge))
    for _ in range(40):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T * (weights * probs * (1 - probs)) @ design + np.diag(ridge)
        coefs -= (
            np.linalg.solve(
                hessian, design.T @ (weights * (probs - targets)) + ridge * coefs
            )
            / 2
        )
    return lambda rows: rows @ coefs[:-1] + coefs[-1]


def cotrained_scores(views, penalties, labels, rounds, per_round, confidence=0.95):
    """Co-train on two dense feature matrices whose first rows are labeled; return each row's positive-class probability."""
    rank_in_class = np.array(
        [np.sum(labels[: row + 1] == label) for row, label in enumerate(labels)]
    )
    holdout_rows = np.flatnonzero(rank_in_class % 4 == 1)
    train_rows = np.flatnonzero(rank_in_class % 4 != 1)
    holdout_labels = labels[holdout_rows]
    pseudo_labels = [[], []]
    smoothed_labels = np.where(
        holdout_labels,
        (holdout_labels.sum() + 1) / (holdout_labels.sum() + 2),
        1 / ((1 - holdout_labels).sum() + 2),
    )
    for round_num in range(1, rounds + 2):
        view_logits = []
        for features, penalty, view_pseudo_labels in zip(
            views, penalties, pseudo_labels
        ):
            rows, targets, weights = map(
                np.array,
                zip(
                    *((row, labels[row], 1.0) for row in train_rows),
                    *view_pseudo_labels,
                ),
            )
            raw_logits = _fit_logistic(features[rows], targets, weights, penalty)(
                features
            )[:, None]
            view_logits.append(
                _fit_logistic(raw_logits[holdout_rows], smoothed_labels, 1, 1.0)(
                    raw_logits
                )
            )
        losses = [
            np.mean(
                np.logaddexp(0, logits[holdout_rows])
                - holdout_labels * logits[holdout_rows]
            )
            for logits in view_logits
        ]
        for other_view, logits, loss in zip((1, 0), view_logits, losses):
            view_weight = min(1, losses[other_view] / loss) ** 2
            confident_rows = [
                row
                for row in range(len(labels), len(logits))
                if 1 / (1 + np.exp(-abs(logits[row]))) >= confidence
            ]
            pseudo_labels[other_view] = []
            for label in (0, 1):
                class_rows = (
                    row for row in confident_rows if (logits[row] > 0) == label
                )
                ranked = sorted(class_rows, key=lambda row: -round(abs(logits[row]), 9))
                quota = math.ceil(
                    round_num * per_round * np.sum(labels == label) / len(labels)
                )
                pseudo_labels[other_view] += [
                    (row, label, view_weight * np.tanh(abs(logits[row]) / 2))
                    for row in ranked[:quota]
                ]
    stacked_logits = np.column_stack(view_logits)
    return 1 / (
        1
        + np.exp(
            -_fit_logistic(stacked_logits[holdout_rows], smoothed_labels, 1, 1.0)(
                stacked_logits
            )
        )
    )
