"""Tests for customer segmentation and the proxy label, checked against brute-force k-means."""

from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.samples import make_df
from tillscore.models import kmeans
from tillscore.models.segments import MEASURES, Segment, Segmentation
from tillscore.queries import labels
from tillscore.queries.streams import MERGED_RFM_SQL
from tillscore.sources.tables import load_table

RFM_SCHEMA = "customer_id long, recency long, frequency long, monetary double"


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def clustered(spark, folder):
    return (
        labels.rfm_kmeans(spark, folder)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )


def test_clusters_converge_to_near_optimal_cost(clustered, folder):
    assert len(clustered) == len(run_sql(labels.RFM_SQL, folder).df().dropna())
    points = brute_force.standardise(clustered[list(MEASURES)])
    means = np.array(
        [points[clustered.cluster == cluster].mean(axis=0) for cluster in range(3)]
    )
    assert list(means[:, 0]) == sorted(means[:, 0])
    distances = np.linalg.norm(points - means[clustered.cluster], axis=1)
    assert clustered.distance.values == pytest.approx(distances, abs=1e-9)
    assert (
        brute_force.assign_nearest_centres(points, means) == clustered.cluster
    ).mean() >= 0.99
    assert (
        np.square(clustered.distance).sum()
        <= 1.01 * brute_force.fit_best_kmeans(points, 3)[0]
    )


def test_centroids_match_cluster_sizes_and_means(spark, folder, clustered):
    members = clustered.groupby("cluster")
    means = members[list(MEASURES)].mean()
    criteria_agree = bool((means.frequency + means.monetary).idxmin() == 2)
    expected = [
        (c, int(members.size()[c]), *map(float, means.loc[c]), c == 2, criteria_agree)
        for c in range(3)
    ]
    assert_same_rows(labels.cluster_centroids(spark, folder), expected)


def test_sweep_cost_is_near_optimal_for_every_k(spark, folder, clustered):
    points = brute_force.standardise(clustered[list(MEASURES)])
    sweep = (
        labels.cluster_count_sweep(spark, folder)
        .toPandas()
        .sort_values(["k", "cluster"])
    )
    assert sweep.k.unique().tolist() == [2, 3, 4, 5, 6]
    for k, segments in sweep.groupby("k"):
        assert (
            segments.cluster.tolist() == list(range(k))
            and segments.recency.is_monotonic_increasing
        )
        assert segments.customers.sum() == len(points)
        assert segments.cost.sum() <= 1.01 * brute_force.fit_best_kmeans(points, k)[0]


def test_labels_mark_the_most_dormant_cluster(spark, folder, clustered):
    labeled = labels.label_job(spark, folder)
    rfm_rows = (
        run_sql(labels.RFM_SQL, folder)
        .select("customer_id, frequency, monetary, recency")
        .fetchall()
    )
    label_by_customer = (clustered.cluster == 2).astype(int).to_dict()
    assert_same_rows(
        labeled, [(*row, label_by_customer.get(row[0])) for row in rfm_rows]
    )


def test_labels_agree_with_best_reference_fit(spark, data_dir):
    clustered = labels.rfm_kmeans(spark, data_dir).toPandas()
    points = brute_force.standardise(clustered[list(MEASURES)])
    _, reference_clusters = brute_force.fit_best_kmeans(points, 3)
    dormant_cluster = max(
        range(3), key=lambda cluster: points[reference_clusters == cluster, 0].mean()
    )
    assert (
        (reference_clusters == dormant_cluster) == (clustered.cluster == 2)
    ).mean() >= 0.97


def test_kmeans_seeds_at_least_ten_runs_from_input_rows_and_all_converge(
    spark, monkeypatch
):
    points = np.random.default_rng(0).normal(size=(200, 2))
    steps, original_assign = [], kmeans._assign
    monkeypatch.setattr(
        kmeans,
        "_assign",
        lambda df, runs: steps.append(original_assign(df, runs)) or steps[-1],
    )
    kmeans.fit_best_clusterings(
        make_df(
            spark, "id long, a double, b double", zip(range(200), *points.T.tolist())
        ),
        [2, 3],
    )

    def as_set(centres):
        return frozenset(map(tuple, centres))

    initial_centres = {as_set(run.centres) for run in steps[0]}
    assert min(Counter(map(len, initial_centres))[k] for k in (2, 3)) >= 10
    assert all(centres <= as_set(points) for centres in initial_centres)
    for step, next_step in zip(steps, [*steps[1:], []]):
        unconverged = {
            as_set(run.means)
            for run in step
            if np.square(run.means - run.centres).sum() > 1e-5
        }
        assert unconverged == {as_set(run.centres) for run in next_step}


def test_relabelling_uses_saved_segments(spark, folder, clustered):
    relabeled = labels.relabel_with_saved_clusters(spark, folder)
    current_rfm = run_sql(MERGED_RFM_SQL, folder).select(
        "customer_id, frequency, monetary, recency"
    )
    assert_same_rows(relabeled.select(*current_rfm.columns), current_rfm.fetchall())

    after = relabeled.toPandas().set_index("customer_id")
    assert (
        after.old_cluster.fillna(-1).tolist()
        == clustered.cluster.reindex(after.index).fillna(-1).tolist()
    )
    assert (after.cluster.isna() == after[list(MEASURES)].isna().any(axis=1)).all()
    after = after.dropna(subset="cluster")
    before = clustered[list(MEASURES)]
    centres = before.groupby(clustered.cluster).mean() / before.std(ddof=0)
    nearest = brute_force.assign_nearest_centres(
        (after[list(MEASURES)] / before.std(ddof=0)).values, centres.values
    )
    assert (nearest == after.cluster).mean() >= 0.99
    assert (after.is_high_risk == (after.cluster == 2)).all()


def test_migration_counts_monthly_label_transitions(spark, awkward_dir):
    segmentation = Segmentation.fit(
        labels.materialise_rfm(load_table(spark, awkward_dir, "raw_transactions"))
    )
    centres = np.array([segment.centre for segment in segmentation.segments])
    transitions = Counter()
    previous_labels = {}
    history = sorted(run_sql(labels.MONTHLY_RFM_SQL, awkward_dir).fetchall())
    for snapshot, customer, frequency, monetary, recency in history:
        point = (
            np.array([[recency, frequency, monetary]], float) - segmentation.means
        ) / segmentation.stds
        label = (
            None
            if monetary is None
            else int(brute_force.assign_nearest_centres(point, centres)[0] == 2)
        )
        transitions[snapshot, previous_labels.get(customer), label] += 1
        previous_labels[customer] = label
    assert_same_rows(
        labels.label_migration(spark, awkward_dir),
        [(*key, count) for key, count in transitions.items()],
    )


def test_recovers_synthetic_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    centres = [(5, 60, 12.0), (40, 8, 8.0), (300, 2, 4.0)]
    rows = [
        (
            100 * group + n,
            r + int(rng.integers(4)),
            f + int(rng.integers(3)),
            m + rng.random(),
        )
        for group, (r, f, m) in enumerate(centres)
        for n in range(60)
    ]
    for partitions in (1, 7):
        customers = make_df(
            spark, RFM_SCHEMA, [*rows, (900, None, 0, 1.0), (901, 3, 1, None)]
        ).repartition(partitions)
        assigned = (
            Segmentation.fit(customers)
            .assign(customers)
            .select("customer_id", "cluster", "is_high_risk")
        )
        expected = [(key, key // 100, int(key >= 200)) for key, *_ in rows]
        assert_same_rows(assigned, [*expected, (900, None, None), (901, None, None)])


@pytest.mark.parametrize(
    ("points", "sizes"),
    [
        ([], []),
        ([(4, 1, 0.1)] * 5, [5]),
        ([(4, 1, 0.1)] * 5 + [(9, 1, 0.1)], [5, 1]),
        ([(1, 1, 0.1)] * 50 + [(2, 1, 0.1)] * 9 + [(1_000_000, 1, 0.1)], [50, 9, 1]),
    ],
)
def test_segment_count_is_capped_by_distinct_points(spark, points, sizes):
    customers = make_df(
        spark,
        RFM_SCHEMA,
        [(-1, None, 0, 0.0), *((key, *point) for key, point in enumerate(points))],
    )
    segmentation = Segmentation.fit(customers)
    assert [segment.customers for segment in segmentation.segments] == sizes
    assert segmentation.assign(customers).where("is_high_risk IS NULL").count() == 1


def test_recency_tie_is_broken_by_lowest_purchase_activity():
    def make_segmentation(*means):
        return Segmentation(
            [], [], [Segment(n, [], 1, *mean, 0.0) for n, mean in enumerate(means)]
        )

    tied = make_segmentation((1, 1, 1), (9, 2, 5), (9, 30, 1))
    assert (tied.high_risk, tied.criteria_agree) == (1, False)
    unambiguous = make_segmentation((1, 9, 9), (9, 1, 1))
    assert (unambiguous.high_risk, unambiguous.criteria_agree) == (1, True)
