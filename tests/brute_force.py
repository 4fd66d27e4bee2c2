"""Brute-force reference implementations of the library's algorithms, using dense NumPy arrays."""

from collections import Counter
from functools import cached_property

import numpy as np
import pandas as pd

from clusterwatch.sources.schema import CATEGORIES, NUMERICS


def filter_valid_rows(df, numerics=NUMERICS, categories=CATEGORIES):
    is_finite = np.isfinite(df[list(numerics)].astype(float)).all(axis=1)
    return df[is_finite & df[list(categories)].notna().all(axis=1)].reset_index(
        drop=True
    )


def encode(df, train_df, numerics=NUMERICS, categories=CATEGORIES, scaled=True):
    def assemble_features(input_df):
        columns = [input_df[name].to_numpy(float) for name in numerics]
        for name in categories:
            counts = Counter(train_df[name])
            levels = sorted(counts, key=lambda value: (-counts[value], value.encode()))
            columns += [
                (input_df[name] == value).to_numpy(float) for value in levels[:-1]
            ]
        return np.column_stack(columns)

    vectors = assemble_features(df)
    train_vectors = assemble_features(train_df)
    if scaled:
        has_variance = np.ptp(train_vectors, axis=0) > 0
        vectors[:, ~has_variance] = 0.0
        if has_variance.any():
            vectors[:, has_variance] /= train_vectors[:, has_variance].std(
                axis=0, ddof=1
            )
    return vectors


def matrix(arrays):
    return np.array([np.asarray(values) for values in arrays])


def sq_dists(vectors, centroids):
    return np.column_stack(
        [np.square(vectors - centroid).sum(axis=1) for centroid in centroids]
    )


def nearest(vectors, centroids):
    distances = sq_dists(vectors, centroids)
    return distances.argmin(axis=1), distances.min(axis=1)


def means(vectors, assignments, centroids):
    updated_centroids = np.array(centroids, float)
    for cluster in np.unique(assignments):
        updated_centroids[cluster] = vectors[assignments == cluster].mean(axis=0)
    return updated_centroids


def within_cluster_sum_of_squares(vectors, assignments=None):
    """Return the sum of squared distances from each vector to its cluster mean."""
    assignments = (
        np.zeros(len(vectors)) if assignments is None else np.asarray(assignments)
    )
    clusters = (
        vectors[assignments == cluster_id] for cluster_id in np.unique(assignments)
    )
    return sum(np.square(cluster - cluster.mean(axis=0)).sum() for cluster in clusters)


def nth_largest(values, n):
    return np.sort(values)[-n:][0]


def run_lloyd(vectors, centroids, n_trimmed=0):
    for _ in range(40):
        assignments, distances = nearest(vectors, centroids)
        cutoff = (
            nth_largest(distances, n_trimmed) * (1 - 1e-12) if n_trimmed else np.inf
        )
        inliers = distances < cutoff
        previous = centroids
        centroids = means(vectors[inliers], assignments[inliers], centroids)
        if np.linalg.norm(centroids - previous, axis=1).max() <= 1e-5:
            break
    return centroids


def entropy(labels):
    probabilities = np.array(list(Counter(labels).values())) / len(labels)
    return float(-(probabilities * np.log(probabilities)).sum())


def silhouette_scores(vectors, assignments):
    """Compute each row's silhouette score from pairwise squared Euclidean distances."""
    sizes = np.bincount(assignments)
    scores = np.zeros(len(vectors))
    features = vectors[:, np.ptp(vectors, axis=0) > 0]
    for row, cluster in enumerate(assignments):
        totals = np.bincount(
            assignments, np.square(features - features[row]).sum(axis=1)
        )
        others = np.flatnonzero((sizes > 0) & (np.arange(len(sizes)) != cluster))
        if sizes[cluster] > 1 and len(others):
            a = totals[cluster] / (sizes[cluster] - 1)
            b = (totals[others] / sizes[others]).min()
            scores[row] = (b - a) / max(a, b)
    return scores


def adjusted_rand_index(labels_a, labels_b):
    """Compute the adjusted Rand index of two clusterings from their pair confusion matrix."""
    pair_counts = np.zeros(4)
    for row in range(1, len(labels_a)):
        pair_counts += np.bincount(
            2 * (labels_a[:row] == labels_a[row]) + (labels_b[:row] == labels_b[row]),
            minlength=4,
        )
    neither, only_b, only_a, both = pair_counts
    return (2 * (both * neither - only_a * only_b)) / (
        (both + only_a) * (only_a + neither) + (both + only_b) * (only_b + neither)
    )


class TrafficReference:
    """Valid rows from the tables in a data directory, sorted by ID, and their feature vectors."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.archive = filter_valid_rows(
            self.table("connections").sort_values("conn_id")
        )
        live_df = self.table("live_connections").drop_duplicates("conn_id")
        self.live = filter_valid_rows(live_df.sort_values("conn_id"))
        self.profiles = self.table("traffic_profiles").sort_values("profile_id")

    def table(self, name):
        return pd.read_parquet(f"{self.data_dir}/{name}.parquet")

    @cached_property
    def raw(self):
        return encode(self.archive, self.archive, categories=(), scaled=False)

    @cached_property
    def scaled(self):
        return encode(self.archive, self.archive, categories=())

    @cached_property
    def mixed(self):
        return encode(self.archive, self.archive)

    @cached_property
    def live_vectors(self):
        return encode(self.live, self.archive)

    @cached_property
    def profile_vectors(self):
        return encode(self.profiles, self.archive)
