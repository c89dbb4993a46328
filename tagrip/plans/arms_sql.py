"""DuckDB reference SQL for the exactly specified arm queries. Nearest neighbours are found by brute force."""

_TRACKED_POSES = (
    "(SELECT * FROM arm_poses WHERE isfinite(x) AND isfinite(y) AND isfinite(z))"
)
_TIP_X = "(400 * cos(radians(a)) + 300 * cos(radians(a + b)))"
_TIP_Y = "(400 * sin(radians(a)) + 300 * sin(radians(a + b)))"
_MISS = f"sqrt(pow({_TIP_X} - target_x, 2) + pow({_TIP_Y} - target_y, 2))"
_ERROR = f"(abs({_TIP_X} - target_x) + abs({_TIP_Y} - target_y)) / 2"


def _neighbours_sql(poses: str, group_keys: str, k: int) -> str:
    distance = "sqrt(pow(one.x - other.x, 2) + pow(one.y - other.y, 2) + pow(one.z - other.z, 2))"
    return f"""
    SELECT pose_id, {group_keys}, generate_subscripts(nearest, 1)::INT AS neighbour_no, unnest(nearest, recursive := true)
    FROM (
        SELECT one.pose_id, {group_keys}, min({{distance: {distance}, neighbour_id: other.pose_id}}, {k}) AS nearest
        FROM {poses} AS one JOIN {poses} AS other USING ({group_keys}) WHERE one.pose_id <> other.pose_id GROUP BY ALL
    )"""


def _mutual_pairs_sql(poses: str, group_keys: str) -> str:
    return f"""
    SELECT least(pose_id, neighbour_id) AS pose_a, greatest(pose_id, neighbour_id) AS pose_b, {group_keys}, distance
    FROM ({_neighbours_sql(poses, group_keys, 1)}) GROUP BY pose_a, pose_b, {group_keys}, distance HAVING count(*) = 2"""


def _pairing_round_sql(round_no: int) -> str:
    previous_cte = f"pairs{round_no - 1}"
    return f"""
    unpaired{round_no} AS MATERIALIZED (
        SELECT * FROM {_TRACKED_POSES} WHERE pose_id NOT IN (SELECT unnest([pose_a, pose_b]) FROM {previous_cte})
    ), pairs{round_no} AS MATERIALIZED (
        SELECT * FROM {previous_cte}
        UNION ALL
        SELECT pose_a, pose_b, joints, {round_no}, distance FROM ({_mutual_pairs_sql(f"unpaired{round_no}", "joints")})
        JOIN (SELECT joints, 2 * avg(distance) AS bound FROM {previous_cte} WHERE round_no = {round_no - 1} GROUP BY joints)
        USING (joints) WHERE distance <= bound
    )"""


def _joint_angle_sql(joint: int) -> str:
    angle = f"degrees(atan2(sin{joint}, cos{joint}))"
    return f"""
        CASE WHEN sin{joint} = 0 AND cos{joint} = 0 THEN 0
             WHEN isfinite(sin{joint}) AND isfinite(cos{joint}) THEN if({angle} <= -180, 180, {angle}) END"""


def _refinement_sql(steps: list[float]) -> str:
    if not steps:
        return f"SELECT *, {_MISS} AS miss_before, {_ERROR} AS error_before FROM {_COMPLETE_PREDICTIONS}"
    *previous_steps, step = steps
    return f"""
    SELECT * EXCLUDE (moved) FROM (
        SELECT so_far.* REPLACE (a + {step} * da AS a, b + {step} * db AS b), da <> 0 OR db <> 0 AS moved
        FROM ({_refinement_sql(previous_steps)}) AS so_far, range(-1, 2) AS shoulder(da), range(-1, 2) AS elbow(db)
    )
    WHERE NOT moved OR b BETWEEN 0 AND 180
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY round({_MISS}, 9), moved, a, b) = 1"""


_DECODED_PREDICTIONS = f"""(
    SELECT *, {_joint_angle_sql(1)} AS a, {_joint_angle_sql(2)} AS b,
           CASE WHEN isfinite(target_x) AND isfinite(target_y) THEN {_MISS} END AS miss
    FROM arm_predictions
)"""
_COMPLETE_PREDICTIONS = f"(SELECT * FROM {_DECODED_PREDICTIONS} WHERE miss IS NOT NULL)"
_REFINED_PREDICTIONS = f"({_refinement_sql([8, 4, 2, 1, 0.5])})"

NORMALISED_POSITIONS = f"""
WITH cells AS (
    SELECT pose_id, joints, is_test, unnest(['x', 'y', 'z']) AS axis, unnest([x, y, z]) AS value FROM {_TRACKED_POSES}
), training AS (
    SELECT joints, axis, avg(value) AS mean, stddev_pop(value) AS deviation, min(value) AS low, max(value) AS high
    FROM cells WHERE NOT is_test GROUP BY ALL
)
SELECT pose_id, list(if(low = high, 0, (value - mean) / deviation) ORDER BY axis) AS zscores,
       list(if(low = high, 0, (value - low) / (high - low)) ORDER BY axis) AS minmax
FROM cells JOIN training USING (joints, axis) GROUP BY pose_id"""

RUN_SUMMARIES = f"""
SELECT run_id, joints, count(*) AS pose_count, avg(x) AS centre_x, avg(y) AS centre_y, avg(z) AS centre_z,
       avg(distance) AS mean_distance, max(distance) AS radius
FROM (
    SELECT *, sqrt(pow(x - avg(x) OVER run, 2) + pow(y - avg(y) OVER run, 2) + pow(z - avg(z) OVER run, 2)) AS distance
    FROM {_TRACKED_POSES} WINDOW run AS (PARTITION BY run_id, joints)
)
GROUP BY run_id, joints"""

NEAREST_POSES = f"SELECT pose_id, neighbour_no, neighbour_id, distance FROM ({_neighbours_sql(_TRACKED_POSES, 'joints', 3)})"

REPEATED_PAIRING = f"""
WITH pairs1 AS MATERIALIZED (
    SELECT pose_a, pose_b, joints, 1 AS round_no, distance FROM ({_mutual_pairs_sql(_TRACKED_POSES, "joints")})
), {",".join(_pairing_round_sql(round_no) for round_no in (2, 3, 4, 5))}
SELECT * FROM pairs5"""

PAIRING_PROGRESS = f"""
SELECT joints, round_no, count(*) AS pair_count, avg(distance) AS mean_distance, min(distance) AS min_distance,
       max(distance) AS max_distance
FROM ({REPEATED_PAIRING}) GROUP BY ALL"""

PAIR_DISTANCES_PER_RUN = f"""
SELECT run_id, joints, pose_count, count(distance) AS pair_count, avg(distance) AS mean_distance,
       min(distance) AS min_distance, max(distance) AS max_distance
FROM (SELECT run_id, joints, count(*) AS pose_count FROM {_TRACKED_POSES} GROUP BY ALL)
LEFT JOIN ({_mutual_pairs_sql(_TRACKED_POSES, "run_id, joints")}) USING (run_id, joints)
GROUP BY ALL"""

ARM_POSITIONS = f"""
SELECT prediction_id, a AS angle1, b AS angle2, round({_TIP_X}, 9) AS reached_x, round({_TIP_Y}, 9) AS reached_y, miss
FROM {_DECODED_PREDICTIONS}"""

MODEL_METRICS = f"""
SELECT model_name, axis, count(*) AS n, avg(abs(reached - wanted)) AS mae, avg(pow(reached - wanted, 2)) AS mse,
       sqrt(mse) AS rmse, CASE WHEN min(wanted) < max(wanted) THEN 1 - mse / var_pop(wanted) END AS r2,
       CASE WHEN n > 3 THEN 1 - (1 - r2) * (n - 1) / (n - 3) END AS adjusted_r2
FROM (
    SELECT model_name, unnest(['x', 'y']) AS axis, unnest([target_x, target_y]) AS wanted,
           unnest([{_TIP_X}, {_TIP_Y}]) AS reached
    FROM {_COMPLETE_PREDICTIONS}
)
GROUP BY model_name, axis"""

PATH_ERRORS = f"""
SELECT model_name, path_id, count(*) AS n, avg({_ERROR}) AS mae, stddev_pop({_ERROR}) AS error_std,
       CASE WHEN count(DISTINCT (target_x, target_y)) > 1
            THEN 1 - avg(miss * miss) / (var_pop(target_x) + var_pop(target_y)) END AS r2
FROM {_COMPLETE_PREDICTIONS} GROUP BY model_name, path_id"""

DISTANCE_LOSSES = f"""
SELECT model_name, count(miss) AS n, count(*) - count(miss) AS skipped, avg(miss) AS loss, max(miss) AS worst_miss
FROM {_DECODED_PREDICTIONS} GROUP BY model_name"""

REFINED_PREDICTIONS = f"""
SELECT prediction_id, a AS angle1, b AS angle2, miss_before, {_MISS} AS miss_after FROM {_REFINED_PREDICTIONS}"""

REFINEMENT_GAINS = f"""
SELECT model_name, path_id, count(*) AS n, avg(error_before) AS mae_before, stddev_pop(error_before) AS std_before,
       avg({_ERROR}) AS mae_after, stddev_pop({_ERROR}) AS std_after
FROM {_REFINED_PREDICTIONS} GROUP BY model_name, path_id"""
