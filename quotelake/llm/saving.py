"""Save and load fitted models and indexes for reuse across Spark applications.

Their tables are held in scratch storage, which is deleted when the application ends. The saved format is a
directory with one Parquet table per DataFrame field and a JSON file for the other fields, all of bounded size.
"""

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from quotelake.llm.impact_search import ImpactIndex
from quotelake.llm.language import LanguageModel
from quotelake.llm.permutation_index import PermutationIndex
from quotelake.llm.url_filter import UrlModel
from quotelake.sources.files import Folder

FittedModel = ImpactIndex | LanguageModel | PermutationIndex | UrlModel

_METADATA_FILE = "fitted.json"


def save(spark: SparkSession, model: FittedModel, path: str) -> None:
    """Save to a new or empty directory. Metadata is written last so that a partial save can't be loaded."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{folder.path} isn't empty.")
    tables = {
        name: value
        for name, value in vars(model).items()
        if isinstance(value, DataFrame)
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder.path}/{name}")
    values = {name: value for name, value in vars(model).items() if name not in tables}
    metadata = {"kind": type(model).__name__, "tables": list(tables), "values": values}
    folder.create_text(_METADATA_FILE, json.dumps(metadata, default=_array_as_object))


def load[T: FittedModel](spark: SparkSession, model_class: type[T], path: str) -> T:
    """Load a model or index written by `save`. Its type must be `model_class`. Tables are read in place."""
    folder = Folder(spark, path)
    if not folder.has(_METADATA_FILE):
        raise FileNotFoundError(f"{folder.path} holds no saved model or index.")
    metadata = json.loads(
        folder.read_text(_METADATA_FILE), object_hook=_array_or_object
    )
    if metadata["kind"] != model_class.__name__:
        raise TypeError(
            f"{folder.path} holds a {metadata['kind']}, not a {model_class.__name__}."
        )
    tables = {
        name: spark.read.parquet(f"{folder.path}/{name}") for name in metadata["tables"]
    }
    return model_class(**tables, **metadata["values"])


def _array_as_object(array: np.ndarray) -> dict:
    return {
        "dtype": array.dtype.name,
        "shape": array.shape,
        "numbers": array.ravel().tolist(),
    }


def _array_or_object(found: dict) -> np.ndarray | dict:
    if found.keys() != {"dtype", "shape", "numbers"}:
        return found
    return np.array(found["numbers"], found["dtype"]).reshape(found["shape"])
