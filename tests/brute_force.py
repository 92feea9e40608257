"""Brute-force reference implementations of the model computations, independent of the library."""

import itertools
import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq


def read_trees(data_dir, version):
    """Read the node list of each tree in a saved model version."""
    rows = pq.read_table(f"{data_dir}/model_trees.parquet").to_pylist()
    return [row["nodes"] for row in rows if row["model_version"] == version.name]


def model_inputs(features_df, input_names):
    """Collect the named inputs of a feature view as a pandas DataFrame of floats, indexed by id."""
    pdf = features_df.toPandas().set_index("id").sort_index()
    for name in input_names:
        if name.startswith("class ("):
            pdf[name] = pdf["class"] == name.removeprefix("class (").removesuffix(")")
    return pdf[list(input_names)].astype(float)


def margins(trees, inputs):
    """Sum the leaf values for each row. ``inputs`` maps names to broadcast-compatible arrays."""

    def evaluate(nodes, node_index):
        node = nodes[node_index]
        if node.get("feature") is None:
            return node["leaf_value"]
        values = np.asarray(inputs[node["feature"]])
        go_left = np.where(
            np.isnan(values), node["null_left"], values <= node["threshold"]
        )
        return np.where(
            go_left,
            evaluate(nodes, node["left_node"]),
            evaluate(nodes, node["right_node"]),
        )

    return sum(evaluate(nodes, 0) for nodes in trees)


def probabilities(trees, inputs):
    return 1 / (1 + np.exp(-margins(trees, inputs)))


def shapley_values(trees, samples, background):
    """Compute exact Shapley values tree by tree, enumerating all coalitions and row pairs."""
    result = pd.DataFrame(0.0, samples.index, samples.columns)
    for nodes in trees:
        features = sorted({node.get("feature") for node in nodes} - {None})
        coalition_values = {}
        for mask in itertools.product([False, True], repeat=len(features)):
            inputs = {
                name: (
                    samples[[name]].to_numpy()
                    if in_coalition
                    else background[name].to_numpy()
                )
                for name, in_coalition in zip(features, mask)
            }
            pair_margins = np.broadcast_to(
                margins([nodes], inputs), (len(samples), len(background))
            )
            coalition_values[frozenset(itertools.compress(features, mask))] = (
                pair_margins.mean(axis=1)
            )
        for coalition, name in itertools.product(coalition_values, features):
            if name not in coalition:
                weight = 1 / (
                    len(features) * math.comb(len(features) - 1, len(coalition))
                )
                result[name] += weight * (
                    coalition_values[coalition | {name}] - coalition_values[coalition]
                )
    return result


def grid(values, resolution):
    values = values.dropna()
    if values.nunique() < resolution:
        return sorted(values.unique())
    low, high = np.percentile(values, [5, 95])
    return [low + (high - low) * i / (resolution - 1) for i in range(resolution)]


def auc(labels, scores):
    """Compute AUC as the fraction of all positive-negative pairs that are ranked correctly."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pair_signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return (pair_signs.mean() + 1) / 2 if pair_signs.size else None
