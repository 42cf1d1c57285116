"""Persist fitted models so new data is transformed consistently and stored codes can be decoded.

A model is a dataclass of numbers, NumPy arrays and nested dataclasses, such as ``Codebooks``,
``WhiteningModel`` or ``UrlModel``. It is serialized as a plain table with one row per array, which
any Parquet reader can open. Loading a model never executes code from the file.
"""

import re
from collections.abc import Iterator
from dataclasses import fields, is_dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from scoreloom.errors import InputError
from scoreloom.runtime import folders
from scoreloom.sinks.tables import read_table, table_path, write_table

_MODEL_SCHEMA = pa.schema(
    dict(
        field=pa.string(),
        shape=pa.list_(pa.int64()),
        integers=pa.list_(pa.int64()),
        reals=pa.list_(pa.float64()),
    )
)


def save_model(spark: SparkSession, model: Any, folder: str) -> None:
    """Write or overwrite the table in ``folder`` named for the model class, e.g. ``url_model``."""
    table = pa.Table.from_pylist(list(_flatten_fields(model, ())), _MODEL_SCHEMA)
    write_table(
        spark.createDataFrame(table).coalesce(1), folder, _get_table_name(type(model))
    )


def load_model[Model](
    spark: SparkSession, model_class: type[Model], folder: str
) -> Model:
    """Load the ``model_class`` instance saved in ``folder``. The round trip is bit-exact."""
    table_name = _get_table_name(model_class)
    if not folders.exists(spark, table_path(folder, table_name)):
        raise InputError(f"{folder} has no table {table_name}")
    rows_by_field = {
        row.field: row for row in read_table(spark, folder, table_name).collect()
    }

    def deserialize(field_type: type, path: tuple[str, ...]) -> Any:
        if is_dataclass(field_type):
            return field_type(
                **{
                    f.name: deserialize(f.type, (*path, f.name))
                    for f in fields(field_type)
                }
            )
        row = rows_by_field.get(".".join(path))
        if row is None:
            raise InputError(
                f"the table {table_name} in {folder} lacks {'.'.join(path)}"
            )
        values = (
            np.array(row.integers, np.int64)
            if row.reals is None
            else np.array(row.reals)
        )
        return (
            values.reshape(row.shape)
            if field_type is np.ndarray
            else field_type(values.item())
        )

    return deserialize(model_class, ())


def _get_table_name(model_class: type) -> str:
    return re.sub("(?<=.)(?=[A-Z])", "_", model_class.__name__).lower()


def _flatten_fields(obj: Any, path: tuple[str, ...]) -> Iterator[dict[str, Any]]:
    if is_dataclass(obj):
        for field in fields(obj):
            yield from _flatten_fields(getattr(obj, field.name), (*path, field.name))
    else:
        values = np.asarray(obj)
        column = "reals" if values.dtype.kind == "f" else "integers"
        yield {
            "field": ".".join(path),
            "shape": values.shape,
            column: values.ravel().tolist(),
        }
