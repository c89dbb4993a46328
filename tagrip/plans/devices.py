"""Batch and streaming queries over the gripper fleet's logs."""

from pyspark.sql import DataFrame, SparkSession

from tagrip.operators.devices import gestures, gripper, light, proximity, registers
from tagrip.sources.scratch import new_scratch_path
from tagrip.sources.tables import read_table
from tagrip.streaming import devices as live

SAMPLES = "gripper_samples"
CALLS = "driver_calls"
READS = "gesture_reads"


def gripper_control_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the control loop and return the state, measurement, output signal and servo pulse after each sample."""
    return gripper.replay_control_loop(read_table(spark, data_dir, SAMPLES))


def gripper_state_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often and how long each gripper was in the measuring, closing and waiting states."""
    return gripper.compute_state_durations(read_table(spark, data_dir, SAMPLES))


def gripper_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 200 ms between a gripper's inputs."""
    return gripper.find_idle_gaps(read_table(spark, data_dir, SAMPLES))


def sample_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle each device's samples to a minimum interval of 150 ms."""
    return gripper.throttled_samples(read_table(spark, data_dir, SAMPLES))


def light_hysteresis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the light signal after each sample, with hysteresis applied."""
    return light.compute_light_signal(read_table(spark, data_dir, SAMPLES))


def light_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each light signal transition and the duration of the previous level."""
    return light.find_timed_signal_changes(read_table(spark, data_dir, SAMPLES))


def proximity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect two or more consecutive proximity readings outside the default range."""
    return proximity.detect_alerts(read_table(spark, data_dir, SAMPLES))


def proximity_alerts_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect two or more consecutive proximity readings outside the device's configured range."""
    return proximity.detect_configured_alerts(
        read_table(spark, data_dir, SAMPLES), read_table(spark, data_dir, CALLS)
    )


def proximity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise samples into periods when an object was within a sensor's gesture range."""
    return proximity.sessionise(read_table(spark, data_dir, SAMPLES))


def gesture_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the raw gesture buffers into one row per frame."""
    return gestures.extract_frames(read_table(spark, data_dir, READS))


def gesture_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the hand movement in each gesture."""
    return gestures.decode_gestures(read_table(spark, data_dir, READS))


def light_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode 16-bit light values from single-byte register reads."""
    return registers.decode_light_words(read_table(spark, data_dir, CALLS))


def register_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every change to a bit-packed sensor setting."""
    return registers.find_setting_changes(read_table(spark, data_dir, CALLS))


def mode_mask_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mask of enabled sensor features after each call that enables or disables them."""
    return registers.compute_enable_masks(read_table(spark, data_dir, CALLS))


def servo_pulses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the output pulse and read-back angle for each servo command."""
    return registers.compute_servo_pulses(read_table(spark, data_dir, CALLS))


def sample_throttle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples accepted by a streaming 150 ms rate limiter."""
    return _replay_stream(spark, data_dir, SAMPLES, live.THROTTLED_SAMPLES)


def light_hysteresis_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect light signal transitions in streaming mode."""
    return _replay_stream(spark, data_dir, SAMPLES, live.SIGNAL_CHANGES)


def proximity_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect proximity alerts in streaming mode, emitting each at its second out-of-range reading."""
    return _replay_stream(spark, data_dir, SAMPLES, live.PROXIMITY_ALERTS)


def gripper_states_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gripper state transitions, including timeouts, in streaming mode."""
    return _replay_stream(spark, data_dir, SAMPLES, live.GRIPPER_STATES)


def gesture_decode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify hand movements in streaming mode."""
    return _replay_stream(spark, data_dir, READS, live.GESTURES)


def _replay_stream(
    spark: SparkSession, data_dir: str, table: str, detector: live.EventDetector
) -> DataFrame:
    job = live.DeviceEventJob(
        spark, new_scratch_path(spark, "device-follower"), detector
    )
    return job.replay(read_table(spark, data_dir, table)).final_events()
