"""Save and load fitted models. Each save creates a new version, and loading returns the latest."""

import uuid
from dataclasses import fields, is_dataclass
from typing import Any, get_args, get_origin

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tagrip.sources.journal import Journal


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a new version of a model without losing precision.

    A model is a dataclass of numbers, numeric arrays, tuples, dicts, DataFrames and nested
    dataclasses. DataFrames are written before the commit record, so the save is atomic.
    """
    commit_log = Journal(spark, path)
    serialized = _serialize(model, path)
    commit_log.add(
        commit_log.latest() + 1, {"kind": type(model).__name__, "arrays": serialized}
    )


def load_model[Model](spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load the latest version of the model saved at ``path``."""
    commit_log = Journal(spark, path)
    latest_version = commit_log.latest()
    if not latest_version:
        raise FileNotFoundError(f"no saved model in {path}")
    record = commit_log.read(latest_version)
    if record["kind"] != model_cls.__name__:
        raise ValueError(f"{path} holds a {record['kind']}, not a {model_cls.__name__}")
    return _deserialize(spark, model_cls, record["arrays"], path)


def _serialize(obj: Any, path: str) -> Any:
    """Convert ``obj`` to JSON-compatible values. DataFrames are written as Parquet and referenced by directory name."""
    if is_dataclass(obj):
        return {
            field.name: _serialize(getattr(obj, field.name), path)
            for field in fields(obj)
        }
    if isinstance(obj, DataFrame):
        dir_name = f"table-{uuid.uuid4().hex}"
        obj.write.parquet(f"{path}/{dir_name}")
        return dir_name
    if isinstance(obj, dict):
        return [(key, _serialize(value, path)) for key, value in obj.items()]
    return np.asarray(obj).tolist()


def _deserialize(spark: SparkSession, target_type: Any, data: Any, path: str) -> Any:
    if is_dataclass(target_type):
        return target_type(
            **{
                field.name: _deserialize(spark, field.type, data[field.name], path)
                for field in fields(target_type)
            }
        )
    if target_type is DataFrame:
        return spark.read.parquet(f"{path}/{data}")
    if get_origin(target_type) is dict:
        return {
            key: _deserialize(spark, get_args(target_type)[1], value, path)
            for key, value in data
        }
    return np.array(data) if target_type is np.ndarray else target_type(data)
