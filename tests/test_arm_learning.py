"""Test pose generation, clustering, PCA and model training using invariants and held-out accuracy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tagrip.jobs import arm_dataset, arm_models
from tagrip.operators.arms import poses as pose_operators
from tagrip.operators.arms.clustering import fit_centres
from tagrip.operators.arms.spatial import JOINT_LIMITS, LINK_LENGTHS, SpatialModel
from tagrip.operators.arms.training import ConvergenceError
from tagrip.plans import arms
from tagrip.sources.model_files import load_model
from tagrip.sources.tables import SCHEMAS, read_table
from tests.helpers import assert_same_rows, read_complete_poses

DATASETS = ["sf0.01", "awkward"]
XYZ = ["x", "y", "z"]


def collect_by_pose_id(df):
    return df.toPandas().set_index("pose_id").sort_index()


def encode_joint_angles(poses):
    angles = np.radians(np.stack(poses["angles"]))
    return np.stack([np.sin(angles), np.cos(angles)], axis=2).reshape(len(poses), -1)


def assert_uniform(values, low, high):
    normalized = (np.sort(values) - low) / (high - low)
    assert 0 <= normalized[0] and normalized[-1] <= 1
    assert np.abs(normalized - np.linspace(0, 1, len(values))).max() < 2.5 / np.sqrt(
        len(values)
    )


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def best_kmeans_cost(points):
    rng, costs = np.random.default_rng(0), []
    for _ in range(20):
        centroids = rng.choice(np.unique(points, axis=0), 8, replace=False)
        for _ in range(30):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            centroids = pd.DataFrame(points).groupby(assignments).mean().to_numpy()
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("data", DATASETS)
def test_generated_vectors_are_uniform_on_the_grid(spark, tables, data):
    for joints, vectors in (
        arms.pose_generate(spark, tables(data)).toPandas().groupby("joints")
    ):
        recorded = np.stack(
            read_complete_poses(tables(data), joints, tracked=False)["angles"]
        )
        generated = np.stack(vectors["angles"])
        assert sorted(vectors["vector_no"]) == list(range(1, len(recorded) + 1))
        assert (generated % 0.5 == 0).all()
        assert np.abs(np.corrcoef(generated.T) - np.eye(joints)).max() < 5 / np.sqrt(
            len(generated)
        )
        for values, angles in zip(generated.T, recorded.T, strict=True):
            assert_uniform(
                values, np.floor(2 * angles.min()) / 2, np.ceil(2 * angles.max()) / 2
            )


def test_generated_vectors_sample_both_bounds_uniformly(spark):
    poses = spark.range(3000).selectExpr(
        "1 AS joints", "array(if(id = 0, -0.2D, 0.5D)) AS angles"
    )
    counts = dict(
        pose_operators.generate_vectors(poses, 1)
        .groupBy(F.col("angles")[0])
        .count()
        .collect()
    )
    assert counts == pytest.approx({-0.5: 1000, 0.0: 1000, 0.5: 1000}, rel=0.1)


@pytest.mark.parametrize("data", DATASETS)
def test_perturbed_poses_match_sampled_factors_and_offsets(spark, tables, data):
    poses = pd.concat(
        read_complete_poses(tables(data), joints, tracked=False) for joints in (2, 7)
    ).sort_index()
    result = collect_by_pose_id(arms.pose_perturb(spark, tables(data)))
    assert result.index.equals(poses.index)
    assert_uniform(result["factor"], 0.95, 1.05)
    assert_uniform(np.hstack(result["offsets"].tolist()), -2, 2)
    expected = np.hstack(
        (poses["angles"] * result["factor"] + result["offsets"]).tolist()
    ).clip(-180, 180)
    assert np.allclose(np.hstack(result["angles"].tolist()), expected)


@pytest.mark.parametrize(
    "job",
    [
        pose_operators.generate_vectors,
        pose_operators.perturb,
        arm_dataset.cluster_configurations,
    ],
)
def test_output_depends_on_seed_but_not_partitioning(spark, tables, job):
    poses = read_table(spark, tables("awkward"), "arm_poses")
    expected = job(poses, 1).collect()
    assert_same_rows(job(poses.repartition(5, "x"), 1), expected)
    assert sorted(job(poses, 2).collect()) != sorted(expected)


@pytest.mark.parametrize("data", ["sf0.001", "sf0.1", "awkward"])
def test_kmeans_converges_to_low_cost_clusters(spark, tables, data):
    poses = read_complete_poses(tables(data), 7, tracked=False)
    result = collect_by_pose_id(arms.pose_kmeans(spark, tables(data)))
    assert result.index.equals(poses.index) and set(result["cluster_no"]) == set(
        range(8)
    )
    features = encode_joint_angles(poses)
    centroids = np.stack(result["centre"])
    assert np.allclose(result["distance"], np.linalg.norm(features - centroids, axis=1))
    assert np.allclose(
        result["distance"] ** 2,
        squared_distances(features, np.unique(centroids, axis=0)).min(axis=1),
    )
    means = (
        pd.DataFrame(features)
        .groupby(result["cluster_no"].to_numpy())
        .transform("mean")
        .to_numpy()
    )
    cost = (result["distance"] ** 2).sum()
    assert (
        (features - means) ** 2
    ).sum() > 0.99 * cost and cost < 1.1 * best_kmeans_cost(features)


@pytest.mark.parametrize("distinct", [3, 8])
def test_outliers_in_skewed_data_get_separate_clusters(spark, distinct):
    df = spark.range(30_000).selectExpr(
        "id", f"if(id < {distinct - 1}, pow(100, id - 2), 0) AS x"
    )
    centroids = fit_centres(df, "id", ["x"], 8, seed=1)
    assert sorted(centroids.ravel()) == pytest.approx(
        [0, *(100.0 ** (i - 2) for i in range(distinct - 1))]
    )


@pytest.mark.parametrize("data", DATASETS)
def test_dataset_is_clustered_paired_and_exported(spark, tables, tmp_path, data):
    poses = read_complete_poses(tables(data), 7)
    result = collect_by_pose_id(
        arm_dataset.build_dataset(
            read_table(spark, tables(data), "arm_poses"), str(tmp_path), arms.SEED
        )
    )
    assert result.index.equals(poses.index) and set(result["cluster_no"]) == set(
        range(8)
    )
    assert np.abs(np.stack(result["codes"]) - encode_joint_angles(poses)).max() < 1e-12

    positions = poses[XYZ].to_numpy()
    clusters = result["cluster_no"].to_numpy()
    means = poses[XYZ].groupby(clusters).mean().to_numpy()
    cost = ((positions - means[clusters]) ** 2).sum()
    assert squared_distances(positions, means).min(axis=1).sum() > 0.99 * cost
    assert cost < 1.1 * best_kmeans_cost(positions)

    distances = np.where(
        clusters[:, None] == clusters,
        np.sqrt(squared_distances(positions, positions)),
        np.inf,
    )
    np.fill_diagonal(distances, np.inf)
    nearest = distances.argmin(axis=1)
    ids = poses.index.tolist()
    pairs = [
        (ids[a], ids[b], distances[a, b])
        for a, b in enumerate(nearest)
        if nearest[b] == a and distances[a, b] < np.inf
    ]
    paired = result.dropna()
    assert_same_rows(
        zip(paired.index, paired["partner_id"].astype(int), paired["distance"]), pairs
    )

    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/pairs").drop("cluster_no"),
        [pair for pair in pairs if pair[0] < pair[1]],
    )
    distance_stats = paired["distance"].agg(["mean", "min", "max"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/pair_statistics"),
        [(len(pairs) // 2, *distance_stats)],
    )
    centroid_distances = pd.Series(
        np.linalg.norm(positions - means[clusters], axis=1)
    ).groupby(clusters)
    expected = [
        (cluster_no, len(group), *means[cluster_no], group.mean(), group.max())
        for cluster_no, group in centroid_distances
    ]
    assert_same_rows(arms.pose_cluster_summary(spark, tables(data)), expected)


@pytest.mark.parametrize("data", DATASETS)
def test_pca_components_match_covariance_eigenvectors(spark, tables, tmp_path, data):
    features = encode_joint_angles(read_complete_poses(tables(data), 7, tracked=False))
    variances, eigenvectors = np.linalg.eigh(np.cov(features.T))
    components = eigenvectors[:, :-4:-1]
    components = components * np.sign(
        components[np.abs(components).argmax(axis=0), range(3)]
    )
    result = arm_dataset.project_configurations(
        read_table(spark, tables(data), "arm_poses"), str(tmp_path)
    )
    assert np.allclose(
        collect_by_pose_id(result), (features - features.mean(axis=0)) @ components
    )
    explained_variance_ratios = zip(
        ["pc1", "pc2", "pc3"], variances[::-1] / variances.sum()
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/variance_shares"), explained_variance_ratios
    )


@pytest.mark.parametrize(("poses", "rows"), [(3, 0), (4, 4)])
def test_pca_requires_at_least_four_poses(spark, tmp_path, poses, rows):
    identical_poses = spark.createDataFrame(
        [(pose_id, 0, 7, [1.0] * 7, 0.0, 0.0, 0.0, False) for pose_id in range(poses)],
        SCHEMAS["arm_poses"],
    )
    assert_same_rows(
        arm_dataset.project_configurations(identical_poses, str(tmp_path)),
        [(pose_id, 0.0, 0.0, 0.0) for pose_id in range(rows)],
    )


@pytest.mark.parametrize("data", DATASETS)
def test_linear_baseline_matches_least_squares_fit(spark, tables, tmp_path, data):
    poses = read_complete_poses(tables(data), 7)
    features = np.column_stack([np.ones(len(poses)), encode_joint_angles(poses)])
    is_test = poses["is_test"].to_numpy()
    predicted = (
        features[is_test] @ np.linalg.lstsq(features[~is_test], poses[XYZ][~is_test])[0]
    )
    errors = predicted - poses[XYZ][is_test].to_numpy()
    result = arm_models.train_linear_baseline(
        read_table(spark, tables(data), "arm_poses"), str(tmp_path)
    )
    assert np.allclose(
        collect_by_pose_id(result),
        np.column_stack([predicted, np.linalg.norm(errors, axis=1)]),
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/metrics").select("axis", "mae"),
        zip(XYZ, np.abs(errors).mean(axis=0)),
    )


def test_linear_baseline_fits_rank_deficient_training_data(spark, tmp_path):
    rows = [
        (pose_id, 0, 7, [30.0] * 7, float(pose_id), 2.0, 3.0, pose_id == 5)
        for pose_id in range(6)
    ]
    result = arm_models.train_linear_baseline(
        spark.createDataFrame(rows, SCHEMAS["arm_poses"]), str(tmp_path)
    )
    assert_same_rows(result, [(5, 2.0, 2.0, 3.0, 3.0)])


@pytest.mark.parametrize(
    "train", [arm_models.train_supervised, arm_models.train_self_supervised]
)
@pytest.mark.parametrize(
    ("data", "allowed_miss"), [("sf0.001", 60), ("sf0.01", 20), ("awkward", 20)]
)
def test_networks_reach_held_out_positions(
    spark, tables, tmp_path, train, data, allowed_miss
):
    poses = read_table(spark, tables(data), "arm_poses")
    result = collect_by_pose_id(train(poses, str(tmp_path))).join(
        collect_by_pose_id(poses)
    )
    assert result["is_test"].all() and set(
        read_complete_poses(tables(data), 2).query("is_test").index
    ) <= set(result.index)
    angles = result[["angle1", "angle2"]].to_numpy()
    targets = result["x"] + 1j * result["y"]
    assert ((angles > -180) & (angles <= 180)).all()
    assert np.allclose(
        result["miss"],
        abs(np.exp(1j * np.radians(angles.cumsum(axis=1))) @ [400, 300] - targets),
    )
    assert result["miss"][abs(targets).between(100, 700)].mean() < allowed_miss
    assert pytest.approx(result["miss"].mean()) in [
        row.mean_miss for row in spark.read.parquet(f"{tmp_path}/metrics").collect()
    ]


@pytest.mark.parametrize(
    ("train", "hidden"),
    [
        (arm_models.train_supervised, "is_test"),
        (arm_models.train_self_supervised, "true"),
    ],
)
def test_withheld_angles_do_not_leak_into_training(
    spark, tables, tmp_path, train, hidden
):
    poses = read_table(spark, tables("sf0.001"), "arm_poses")
    altered = poses.withColumn(
        "angles", F.expr(f"if({hidden}, transform(angles, angle -> angle / 3), angles)")
    )
    assert_same_rows(
        train(altered, f"{tmp_path}/altered"),
        train(poses, f"{tmp_path}/original").collect(),
    )


def test_supervised_training_handles_both_elbow_directions(spark, tables, tmp_path):
    poses = pose_operators.filter_valid_angles(
        read_table(spark, tables("sf0.01"), "arm_poses"), 2
    )
    mirrored = poses.withColumns(
        {
            "pose_id": -F.col("pose_id"),
            "y": -F.col("y"),
            "angles": F.transform("angles", lambda a: -a),
        }
    )
    mostly_mirrored = mirrored.union(poses.where("x > 0"))
    result = arm_models.train_supervised(mostly_mirrored, str(tmp_path))
    mean_error, mean_elbow_angle = result.agg(F.avg("miss"), F.avg("angle2")).first()
    assert mean_error < 20 and mean_elbow_angle < -45


def reference_tip_position(angles, links):
    x = y = z = 0.0
    for joint, link in reversed(list(enumerate(links))):
        z = z + link
        cos = np.cos(np.radians(angles[joint]))
        sin = np.sin(np.radians(angles[joint]))
        x, y, z = (
            (x * cos + z * sin, y, z * cos - x * sin)
            if joint % 2
            else (x * cos - y * sin, x * sin + y * cos, z)
        )
    return np.array([x, y, z]).T


@pytest.mark.parametrize(
    ("data", "links", "limits"),
    [
        ("sf0.01", LINK_LENGTHS, JOINT_LIMITS),
        ("awkward", LINK_LENGTHS, JOINT_LIMITS),
        ("sf0.001", (170.0,) * 7, (180.0, 120.0) * 3 + (0.0,)),
    ],
)
def test_seven_joint_arm_reaches_held_out_positions(
    spark, tables, tmp_path, data, links, limits
):
    poses = read_table(spark, tables(data), "arm_poses")
    result = collect_by_pose_id(
        arm_models.train_spatial(poses, str(tmp_path), links, limits)
    )
    targets = (
        collect_by_pose_id(poses)
        .query("joints == 7 and is_test")[XYZ]
        .pipe(lambda xyz: xyz[np.isfinite(xyz).all(axis=1)])
    )
    assert (
        result.index.equals(targets.index)
        and (result["miss_after"] <= result["miss_before"]).all()
    )
    for column, stage in (("predicted", "before"), ("refined", "after")):
        angles = np.stack(result[column])
        errors = reference_tip_position(angles.T, links) - targets
        assert (abs(angles) <= limits).all() and np.allclose(
            result[f"miss_{stage}"], np.linalg.norm(errors, axis=1)
        )
        metrics = spark.read.parquet(f"{tmp_path}/metrics").where(
            F.col("stage") == stage
        )
        expected = [
            (axis, errors[axis].abs().mean(), result[f"miss_{stage}"].mean())
            for axis in XYZ
        ]
        assert_same_rows(metrics.select("axis", "mae", "mean_miss"), expected)
    assert data == "awkward" or (
        result["miss_before"].median() < 50 and result["miss_after"].median() < 1
    )


def test_seven_joint_training_ignores_angles_and_test_poses(spark, tables, tmp_path):
    poses = read_table(spark, tables("sf0.001"), "arm_poses")
    altered = poses.drop("angles").withColumn("x", F.expr("if(is_test, x * 1e200, x)"))
    for name, df in (("original", poses), ("moved", altered)):
        assert (
            arm_models.train_spatial(df, f"{tmp_path}/{name}")
            .where("NOT miss_after <= miss_before")
            .isEmpty()
        )
    original_model, altered_model = (
        load_model(spark, SpatialModel, f"{tmp_path}/{name}/model")
        for name in ("original", "moved")
    )
    assert np.array_equal(original_model.weights, altered_model.weights)


def test_raises_when_fit_does_not_converge(spark, tables, monkeypatch):
    monkeypatch.setattr("tagrip.operators.arms.training.MAX_PASSES", 1)
    monkeypatch.setattr("tagrip.operators.arms.clustering.MAX_PASSES", 0)
    for query in (arms.arm_self_supervised_train, arms.pose_kmeans):
        with pytest.raises(ConvergenceError):
            query(spark, tables("sf0.001"))


def test_refinement_reduces_error_for_both_training_methods(spark, tables):
    first, second = arms.arm_training_comparison(spark, tables("sf0.01")).collect()
    assert {first.method, second.method} == {
        "supervised",
        "self_supervised",
    } and first.n == second.n
    assert all(row.miss_after < row.miss_before < 20 for row in (first, second))


@pytest.mark.parametrize(
    "query",
    [
        arms.pose_generate,
        arms.pose_perturb,
        arms.nearest_poses_approx,
        arms.pose_kmeans,
        arms.pose_pca,
        arms.arm_dataset_build,
        arms.arm_model_train,
        arms.arm_self_supervised_train,
        arms.arm_linear_baseline,
        arms.seven_joint_inverse_kinematics,
    ],
)
def test_empty_input_returns_no_rows(spark, tables, query):
    assert query(spark, tables("empty")).collect() == []
