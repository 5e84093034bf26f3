import numpy as np
import pytest

from caseledger.operators.clustering import cluster
from caseledger.operators.similarity import find_most_similar
from caseledger.plans import curves, curves_sql
from tests.support import collect_sorted, sql_rows


def assert_high_recall(neighbors, vectors):
    index_by_key = {key: index for index, key in enumerate(vectors)}
    top_k = min(5, len(vectors) - 1)
    assert [row[:2] for row in neighbors] == [
        (key, n + 1) for key in vectors for n in range(top_k)
    ]
    if not neighbors:
        return
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in vectors.values()]
    )
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)

    assert len({(key, neighbor_key) for key, _, neighbor_key, _ in neighbors}) == len(
        neighbors
    )
    similarities = np.array([row[3] for row in neighbors])
    assert np.allclose(
        similarities,
        [cosines[index_by_key[row[0]], index_by_key[row[2]]] for row in neighbors],
    )
    similarities_by_key = similarities.reshape(-1, top_k)
    assert (np.diff(similarities_by_key) <= 0).all()
    assert (similarities_by_key >= np.sort(cosines)[:, [-top_k]] - 0.01).mean() >= 0.9


@pytest.fixture(params=["large_sample", "sample", "awkward", "undated"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_similar_districts_has_high_recall(spark, folder):
    weekly_curves = {
        krs: cases
        for krs, cases in sql_rows(curves_sql.WEEKLY_CURVES, folder)
        if any(cases)
    }
    assert_high_recall(
        collect_sorted(curves.approx_similar_districts(spark, folder)), weekly_curves
    )


@pytest.mark.parametrize("size", [1, 3, 3000])
def test_similarity_search_handles_small_inputs_and_collinear_vectors(spread_out, size):
    points = np.random.default_rng(0).integers(1, 30, size=(size, 8))
    points[::3] = points[0] * np.arange(1, len(points[::3]) + 1)[:, None]
    vectors = dict(enumerate(points.tolist()))
    df = spread_out.createDataFrame(
        list(vectors.items()), "id bigint, curve array<bigint>"
    )
    assert_high_recall(collect_sorted(find_most_similar(df, 5, block_size=64)), vectors)


def best_clustering_cost(points, num_clusters):
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(30):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_clustering_has_low_cost_and_exact_centroid_distances(spark, folder):
    weekly_curves = [
        row for row in sql_rows(curves_sql.WEEKLY_CURVES, folder) if sum(row[1]) > 0
    ]
    assignments = collect_sorted(curves.cluster_district_curves(spark, folder))
    assert [row[:2] for row in assignments] == [
        (krs, sum(cases)) for krs, cases in weekly_curves
    ]
    if not assignments:
        return
    keys, _, labels, distances = map(np.array, zip(*assignments))
    points = np.array([np.cumsum(cases) / sum(cases) for _, cases in weekly_curves])
    cluster_ids = sorted(set(labels))
    assert len(cluster_ids) == 5 and all(
        keys[labels == cluster_id].min() == cluster_id for cluster_id in cluster_ids
    )

    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        distances,
        centroid_distances[range(len(keys)), np.searchsorted(cluster_ids, labels)],
    )
    assert (distances <= centroid_distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (distances**2).sum() <= 1.5 * best_clustering_cost(points, 5)


@pytest.mark.parametrize("different", [1, 3, 5, 6])
def test_cluster_count_is_min_of_k_and_distinct_points(spark, different):
    rare_points = [[0.1 + 1000.0**-exponent, 1.0] for exponent in range(different - 1)]
    points = list(enumerate([[0.1, 1.0]] * 300 + rare_points))
    df = spark.createDataFrame(points, "id bigint, curve array<double>")
    assignments = cluster(df, "id", "curve", 5).collect()
    assert len({row.cluster_id for row in assignments}) == min(different, 5)
    assert {row.cluster_id for row in assignments if row.id < 300} == {0}
