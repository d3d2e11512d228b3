import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patronage import Settings
from patronage.columns import PROFILE_FEATURES
from patronage.models import kmeans, silhouette
from patronage.models.density import (
    cells,
    chains,
    cores,
    geometry,
    hierarchy,
    spanning,
    with_density_clusters,
)
from patronage.models.scaling import Z_COLUMNS, standardize
from patronage.operators.validation import MissingColumnsError
from patronage.plans import segments, segments_sql
from patronage.runtime import map_concurrently
from tests import brute_force
from tests.support import to_pandas_by_customer, get_query_plan, run_sql


def create_points_df(spark, points, **labels):
    padded = np.pad(
        np.asarray(points, dtype=float),
        [(0, 0), (0, len(Z_COLUMNS) - np.shape(points)[1])],
    )
    customer_ids = [f"p{i:05}" for i in range(len(points))]
    coordinates = dict(zip(Z_COLUMNS, padded.T.copy(), strict=True))
    return spark.createDataFrame(
        pa.table({"customer_unique_id": customer_ids, **coordinates, **labels})
    )


def compute_reference_z_scores(data_dir):
    return to_pandas_by_customer(run_sql(data_dir, segments_sql.Z_SCORES))


def read_crm_segments(data_dir, customer_ids):
    return to_pandas_by_customer(
        run_sql(data_dir, "FROM crm_segments")
    ).segment.reindex(customer_ids)


def make_blobs(seed, sizes, stds):
    rng = np.random.default_rng(seed)
    blob_specs = zip(sizes, stds, strict=True)
    return np.vstack(
        [rng.normal(rng.normal(0, 4, 6), std, (size, 6)) for size, std in blob_specs]
    )


def test_constant_feature_standardizes_to_zero(spark):
    df = spark.range(7).selectExpr(
        "string(id) AS customer_unique_id",
        "0.1D AS flat",
        "nullif(id, 6) % 2 AS varied",
    )
    assert to_pandas_by_customer(
        standardize(df, ["flat", "varied"])
    ).values == pytest.approx(np.array([[0, -1], [0, 1]] * 3))


def test_silhouette_on_small_and_degenerate_inputs(spark):
    points_df = create_points_df(
        spark,
        [[0], [1], [4], [5]],
        pairs=[0, 0, 7, 7],
        alone=[0, 1, 2, 3],
        single=[0] * 4,
    )
    results = silhouette.silhouettes(points_df, ["pairs", "alone", "single"])
    assert [result.value for result in results] == [
        pytest.approx(47 / 63, abs=1e-6),
        0.0,
        None,
    ]
    assert (
        silhouette.silhouettes(
            create_points_df(spark, [[0.1]] * 6, label=[0, 1] * 3), ["label"]
        )[0].value
        == 0.0
    )


@pytest.mark.parametrize("scale", [1.0, 0.01])
def test_silhouette_is_within_reported_error_bound(spark, scale):
    points = np.vstack(
        [
            make_blobs(1, [900, 500, 300], [0.2, 1, 2]) * scale,
            np.zeros((400, 6)),
            np.full((1, 6), 500.0),
        ]
    )
    labelings = {
        "natural": np.repeat(range(5), [900, 500, 300, 400, 1]),
        "random": np.arange(len(points)) % 3,
    }
    results = silhouette.silhouettes(
        create_points_df(spark, points, **labelings), list(labelings)
    )
    for result, labels in zip(results, labelings.values(), strict=True):
        assert (
            abs(result.value - brute_force.silhouette(points, labels))
            <= result.error + 1e-6
            <= silhouette.TOLERANCE
        )


def test_silhouette_is_unchanged_when_summary_is_chunked(spark, monkeypatch):
    points = make_blobs(3, [300, 300], [1, 2])
    points_df = create_points_df(
        spark, points, label=(points[:, 0] > np.median(points[:, 0])) * 1
    )
    (unchunked,) = silhouette.silhouettes(points_df, ["label"])
    monkeypatch.setattr(silhouette, "CELLS_AT_ONCE", 200)
    assert silhouette.silhouettes(points_df, ["label"]) == [pytest.approx(unchunked)]


def test_silhouette_uses_one_python_worker_per_task(spark, monkeypatch):
    points_df = create_points_df(spark, [[0], [1], [4], [5]], label=[0, 0, 1, 1])
    map_in_arrow_counts = []
    original_collect = type(points_df).collect

    def collect_spy(df):
        map_in_arrow_counts.append(
            df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")
        )
        return original_collect(df)

    monkeypatch.setattr(type(points_df), "collect", collect_spy)
    assert silhouette.silhouettes(points_df, ["label"])[0].value == pytest.approx(
        47 / 63, abs=1e-6
    )
    assert max(map_in_arrow_counts) == 1


def test_silhouette_scores_all_points_of_large_dataset_within_tolerance(spark):
    points = np.random.default_rng(0).normal(size=(150_000, 6))
    labels = points[:, :3].argmax(axis=1)
    (result,) = silhouette.silhouettes(
        create_points_df(spark, points, label=labels), ["label"]
    )
    assert result.people == len(points) and result.error <= silhouette.TOLERANCE < 0.02
    assert result.value == pytest.approx(
        brute_force.silhouette(points[:3000], labels[:3000]), abs=0.01
    )


def test_kmeans_selects_k_and_recovers_synthetic_clusters(spark):
    points_df = create_points_df(spark, make_blobs(2, [200, 150, 100, 50], [0.3] * 4))
    best = kmeans.select_best_segmentation(
        kmeans.compare_segmentations(points_df, range(3, 7), seed=42)
    )
    labels = to_pandas_by_customer(
        points_df.withColumn("segment", best.segment())
    ).segment
    assert (
        brute_force.adjusted_rand_index(
            labels, np.repeat(range(4), [200, 150, 100, 50])
        )
        == 1
    )


def test_k_selection_only_tries_k_below_distinct_point_count(spark):
    points_df = create_points_df(spark, [[0], [0], [1], [5], [5], [9]])
    assert [
        fit.k for fit in kmeans.compare_segmentations(points_df, range(3, 11), seed=42)
    ] == [3]
    assert (
        kmeans.compare_segmentations(
            points_df.where("z_recency < 9"), range(3, 11), seed=42
        )
        == []
    )
    assert kmeans.fit_segmentations(points_df.where("z_recency < 5"), [3], seed=42)[
        0
    ].sizes == [2, 1]


def test_empty_cluster_centre_is_replaced(spark):
    points_df = create_points_df(spark, [[0], [1], [10], [11], [30]])
    assert kmeans.finalize_segmentation(
        points_df, {0: [0.0] * 6, 1: [-99.0] * 6}, k=3
    ).sizes == [2, 2, 1]


def test_nearest_centre_uses_vectorized_udf_instead_of_interpreted_expression(spark):
    centres = {7: [4.0] + [0.0] * 5, 2: [0.0] * 6}
    assigned_df = create_points_df(spark, [[-1], [2], [3]]).withColumn(
        "segment", kmeans.nearest_centre(centres)
    )
    assert "ArrowEvalPython" in get_query_plan(
        assigned_df
    ) and "lambdafunction" not in get_query_plan(assigned_df)
    assert to_pandas_by_customer(assigned_df).segment.tolist() == [2, 2, 7]


def test_refinement_stops_at_max_iterations_and_breaks_ties_by_id(spark):
    points = np.pad(np.array([[0.0], [1], [2], [3], [4], [20]]), [(0, 0), (0, 5)])
    points_df = create_points_df(spark, points)
    initial_centres = points[[0, 2]]
    for max_iter in (1, 2, 300):
        segment = kmeans.nearest_centre(
            kmeans.refine_centres(points_df, dict(enumerate(initial_centres)), max_iter)
        )
        labels = to_pandas_by_customer(points_df.withColumn("segment", segment)).segment
        assert (
            labels.tolist()
            == brute_force.lloyd_kmeans(points, initial_centres, max_iter).tolist()
        )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_segment_jobs_match_reference_implementations(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    points = compute_reference_z_scores(data_dir)
    crm_segments = read_crm_segments(data_dir, points.index)
    jobs = [
        segments.kmeans_segment_refresh,
        segments.segment_silhouette,
        segments.pca_projection,
    ]
    refreshed_df, silhouette_df, projection_df = map_concurrently(
        spark, lambda job: job(spark, data_dir), jobs
    )

    initial_centres = np.array(
        [points[crm_segments == segment_id].mean() for segment_id in range(3)]
    )
    assert (
        to_pandas_by_customer(refreshed_df).segment_kmeans.tolist()
        == brute_force.lloyd_kmeans(points.values, initial_centres).tolist()
    )

    has_segment = crm_segments >= 0
    expected = brute_force.silhouette(
        points[has_segment].values, crm_segments[has_segment].values
    )
    assert tuple(silhouette_df.first()) == (
        has_segment.sum(),
        crm_segments[has_segment].nunique(),
        pytest.approx(expected, abs=0.01),
    )

    components = np.linalg.svd(points.values, full_matrices=False).Vh[:2]
    components *= np.sign(components[[0, 1], np.abs(components).argmax(axis=1)])[
        :, None
    ]
    assert to_pandas_by_customer(projection_df)[["x", "y"]].values == pytest.approx(
        points.values @ components.T, abs=1e-8
    )


def test_k_selection_reports_consistent_metrics_for_each_candidate(spark, small_dir):
    points = compute_reference_z_scores(small_dir).values
    candidates = segments.kmeans_k_selection(spark, small_dir).toPandas()
    assert sorted(set(candidates.k)) == list(range(3, 11))
    assert set(candidates[candidates.selected].silhouette) == {
        candidates.silhouette.max()
    }
    for k, fit in candidates.groupby("k"):
        labels = brute_force.assign_nearest_centres(points, fit[list(Z_COLUMNS)].values)
        assert (
            fit.segment_kmeans.tolist() == list(range(k))
            and fit.z_monetary.is_monotonic_increasing
        )
        assert fit.customers.tolist() == pytest.approx(
            np.bincount(labels), abs=0.01 * len(points)
        )
        assert fit.silhouette.iloc[0] == pytest.approx(
            brute_force.silhouette(points, labels), abs=0.01
        )


def test_selected_segmentation_is_written_with_features(
    spark, odd_dir, empty_dir, tmp_path
):
    points = compute_reference_z_scores(odd_dir)
    result = to_pandas_by_customer(
        segments.kmeans_segmentation(spark, odd_dir, tmp_path, Settings(max_segments=5))
    )
    centres = points.groupby(result.segment_kmeans).mean().values
    assert (
        brute_force.assign_nearest_centres(points.values, centres)
        == result.segment_kmeans
    ).all()
    expected = brute_force.silhouette(points.values, result.segment_kmeans)
    assert result.silhouette.iloc[0] == pytest.approx(expected, abs=0.01)
    stored = to_pandas_by_customer(
        spark.read.parquet(f"{tmp_path}/kmeans_segments.parquet")
    )
    assert stored.shape[1] == 11 and stored.segment_kmeans.equals(result.segment_kmeans)
    assert spark.read.csv(f"{tmp_path}/silhouettes.csv", header=True).count() == 3
    assert segments.kmeans_segmentation(spark, empty_dir).isEmpty()


def make_density_cases():
    rng = np.random.default_rng(7)
    angles = rng.uniform(0, 2 * np.pi, 700)
    rings = rng.normal(
        np.column_stack([np.cos(angles), np.sin(angles)])
        * rng.choice([1, 3], (700, 1)),
        0.08,
    )
    mixed = np.vstack(
        [make_blobs(4, [300, 250, 90, 40], [0.1, 1, 0.5, 30]), np.ones((300, 6))]
    )
    return {
        "blobs, outliers and a heap of copies": (mixed, 40, 10),
        "a lattice full of ties": (
            rng.geometric(0.15, (900, 2)) + 40 * rng.integers(0, 2, (900, 2)),
            12,
            4,
        ),
        "ties in the last bit": (
            np.round(make_blobs(6, [400, 300], [0.5, 0.3])[:, :2], 1),
            3,
            25,
        ),
        "two rings": (rings, 60, 5),
        "tiny clusters": (rng.random((300, 3)), 2, 1),
    }


def test_density_clusters_match_brute_force_hdbscan(spark, monkeypatch):
    # Lower the limits so small inputs exercise the large-data paths: cell borders, skewed cells, shuffle joins and bands.
    monkeypatch.setattr(cells, "MAX_VISITORS", 100)
    monkeypatch.setattr(spanning, "WIDE_FRAGMENT_CELLS", 1)
    monkeypatch.setattr(spanning, "MAX_BROADCAST_ROWS", 100)
    monkeypatch.setattr(chains, "LINKS_PER_TASK", 30)
    monkeypatch.setattr(hierarchy, "BAND_LINKS", 25)

    def check_case(case):
        name, (points, min_size, neighbours) = case
        clustered_df = with_density_clusters(
            create_points_df(spark, points),
            "label",
            min_size,
            neighbours,
            min_cell_sites=40,
        )
        actual = to_pandas_by_customer(clustered_df).label
        expected = brute_force.hdbscan(points.astype(float), min_size, neighbours)
        assert set(actual) == set(expected) and len(set(expected)) > 1, name
        assert (
            (actual == -1) == (expected == -1)
        ).all() and brute_force.adjusted_rand_index(actual, expected) == 1, name

    map_concurrently(spark, check_case, make_density_cases().items())


@pytest.mark.parametrize("fragment_width", [1, 7])
def test_link_search_is_exact_and_prunes_distant_sites(monkeypatch, fragment_width):
    rng = np.random.default_rng(0)
    points = np.unique(rng.integers(0, 80, (3_000, 2)), axis=0)
    fragments = points // fragment_width @ [100, 1]
    core_distances = rng.integers(0, 4, len(points)) * 1.0
    sites = {
        "x": points[:, 0],
        "y": points[:, 1],
        "core": core_distances,
        "fragment": fragments,
    }
    sites = pa.table({**sites, "block": geometry.assign_block_ids(points * 1.0)})
    distance_counts = []
    original_distances = geometry.distances

    def distances_spy(*args):
        distance_counts.append((result := original_distances(*args)).size)
        return result

    monkeypatch.setattr(geometry, "distances", distances_spy)
    links = spanning._search_links(
        sites, sites, ["x", "y"], np.full(len(points), np.inf)
    )
    assert sum(distance_counts) < 64 * len(points)

    mutual_reachability = np.maximum(
        ((points[:, None] - points) ** 2).sum(axis=2),
        np.maximum.outer(core_distances, core_distances),
    )
    mutual_reachability[fragments[:, None] == fragments] = np.inf
    assert links["fragment"].to_pylist() == sorted(set(fragments))
    for link in links.to_pylist():
        min_distances = mutual_reachability[fragments == link["fragment"]].min(axis=0)
        assert (link["length"], link["target"]) == (
            min_distances.min(),
            fragments[min_distances == min_distances.min()].min(),
        )


def test_sites_are_packed_into_one_row_per_cell_with_exact_core_distances(spark):
    x, y = np.random.default_rng(0).random((2, 2_000))
    sites_df = spark.createDataFrame(
        pa.table({"x": x, "y": y, "weight": np.ones(len(x), dtype=np.int64)})
    )
    cell_table = cores.with_core_distances(
        cells.place(sites_df, ["x", "y"], len(x), 500), ["x", "y"], 5
    ).toArrow()
    assert 1 < len(cell_table) == len(cell_table["cell"].unique())
    expected = np.sort((x[:, None] - x) ** 2 + (y[:, None] - y) ** 2, axis=1)[:, 5]
    assert (
        cells.deserialize_rows(cell_table["sites"]).sort_by("x")["core"].to_pylist()
        == expected[np.argsort(x)].tolist()
    )


def test_too_few_or_identical_points_are_all_noise(spark):
    for points in (make_blobs(5, [20, 19], [0.1, 0.1]), np.ones((100, 6))):
        assert set(
            to_pandas_by_customer(
                with_density_clusters(create_points_df(spark, points), "label", 20, 3)
            ).label
        ) == {-1}


def test_density_segmentation_job_matches_brute_force_hdbscan(
    spark, small_dir, tmp_path
):
    labels = to_pandas_by_customer(
        segments.density_segmentation(spark, small_dir, tmp_path)
    ).segment_hdbscan
    assert (
        brute_force.adjusted_rand_index(
            labels,
            brute_force.hdbscan(compute_reference_z_scores(small_dir).values, 200, 10),
        )
        > 0.99
    )
    summary = spark.read.json(f"{tmp_path}/density_summary.json").first()
    assert (summary.segments, summary.noise_share) == (
        labels.max() + 1,
        (labels == -1).mean(),
    )
    assert list(
        to_pandas_by_customer(spark.read.parquet(f"{tmp_path}/density_map.parquet"))
    ) == ["segment_hdbscan", "x", "y"]


@pytest.mark.parametrize("listed", [("monetary",), ("credit_share", "recency")])
def test_segmentation_and_profiling_on_subset_of_stored_features(
    spark, tmp_path, listed
):
    values = make_blobs(8, [90, 60, 50], [0.1] * 3)
    feature_arrays = {
        name: pa.array(values[:, i], mask=np.arange(200) == i)
        for i, name in enumerate(PROFILE_FEATURES)
    }
    pq.write_table(
        pa.table({"customer_unique_id": np.arange(200), **feature_arrays}),
        tmp_path / "customer_features.parquet",
    )
    with pytest.raises(MissingColumnsError, match="age, height"):
        segments.chosen_feature_segmentation(
            spark, tmp_path, settings=Settings(segment_features=("age", "height"))
        )
    settings = Settings(segment_features=listed, max_segments=3, min_cluster_size=30)
    result = to_pandas_by_customer(
        segments.chosen_feature_segmentation(spark, tmp_path, tmp_path, settings)
    )

    features = pa.table(feature_arrays).to_pandas().dropna(subset=list(listed))
    points = (
        features[list(listed)]
        .apply(lambda column: (column - column.mean()) / column.std(ddof=0))
        .values
    )
    assert list(result.index) == list(features.index)
    assert (
        brute_force.adjusted_rand_index(
            result.segment_hdbscan, brute_force.hdbscan(points, 30, 10)
        )
        == 1
    )
    assert result.silhouette.values == pytest.approx(
        brute_force.silhouette(points, result.segment_kmeans), abs=0.015
    )
    for label_col in ("segment_kmeans", "segment_hdbscan"):
        segments_path = f"{tmp_path}/feature_segments.parquet"
        profiles = (
            segments.stored_segment_profiles(spark, segments_path, label_col, tmp_path)
            .toPandas()
            .set_index("segment")
        )
        means = features.groupby(result[label_col]).mean().loc[profiles.index]
        assert profiles[list(PROFILE_FEATURES)].values == pytest.approx(
            means.values, abs=0.0051
        )
        assert (
            profiles.customers.to_dict() == result[label_col].value_counts().to_dict()
        )
        assert profiles.monetary.is_monotonic_decreasing and set(
            profiles.label_column
        ) == {label_col}
