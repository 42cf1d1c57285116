"""Helpers for building small test input directories. All test data is synthetic."""

import json
import os
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from scoreloom.sources.registry import SCHEMAS
from scoreloom.sources.schema import RECORD_SCHEMA

_ARROW_TYPES = {"string": pa.string(), "double": pa.float64(), "boolean": pa.bool_()}
_FILE_FIELDS = [("file_path", pa.string()), ("content", pa.string())]

ARROW_SCHEMAS = {
    "eval_records": to_arrow_schema(RECORD_SCHEMA),
    "record_files": pa.schema(
        [*_FILE_FIELDS, ("modified_at", pa.timestamp("us", "UTC"))]
    ),
    "card_files": pa.schema(_FILE_FIELDS),
    **{
        table: pa.schema(
            (name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()
        )
        for table, columns in SCHEMAS.items()
    },
}

# Disable automatic broadcast joins so that joins shuffle, as they do between large tables.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def result(name="quiz", score=0.5, metric="Accuracy", args=None, **metric_config):
    return {
        "evaluation_name": name,
        "source_data": {"dataset_name": "quiz", "source_type": "other"},
        "metric_config": {
            "metric_name": metric,
            "lower_is_better": False,
            **metric_config,
        },
        "score_details": {"score": score},
        "generation_config": None if args is None else {"generation_args": args},
    }


def make_document(
    run="run", results=None, model="acme/owl", org="Acme", retrieved="2026-05-01"
):
    """Build the JSON document for a valid record file."""
    return {
        "evaluation_id": run,
        "schema_version": "1.0",
        "retrieved_timestamp": retrieved,
        "source_metadata": {
            "source_type": "evaluation_run",
            "source_organization_name": org,
            "evaluator_relationship": "third_party",
        },
        "eval_library": {"name": "rig", "version": "1"},
        "model_info": {"name": "a model", "id": model},
        "evaluation_results": [result()] if results is None else results,
    }


def make_record_row(path, document):
    """Convert a document to an ``eval_records`` row."""
    results = [
        entry and entry | {"source_data": json.dumps(entry["source_data"])}
        for entry in document["evaluation_results"]
    ]
    path_fields = {"record_path": path, "source_config": path.split("/")[1]}
    return document | path_fields | {"evaluation_results": results}


def make_file_row(path, content, modified_at=datetime(2026, 5, 2, tzinfo=UTC)):
    """Build a file table row, serializing content to JSON unless it is a string or None."""
    text = (
        content if content is None or isinstance(content, str) else json.dumps(content)
    )
    return {"file_path": path, "content": text, "modified_at": modified_at}


def alias(entity_type, raw_value, canonical_id, source=None, status="active"):
    return {
        "id": f"{entity_type}|{raw_value}|{canonical_id}|{source}|{status}",
        "entity_type": entity_type,
        "raw_value": raw_value,
        "canonical_id": canonical_id,
        "source_config": source,
        "status": status,
    }


def write_rows(path, table, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), ARROW_SCHEMAS[table]), path)


def write_inputs(folder, **tables):
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for table in ARROW_SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def write_file_tree(folder, file_rows):
    """Write each file table row as a file under ``folder``."""
    for row in file_rows:
        path = folder / row["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            b"\xff\xfe" if row["content"] is None else row["content"].encode()
        )
        os.utime(path, (0, row["modified_at"].timestamp()))
    return str(folder)


def make_df(spark, **columns):
    """Create a DataFrame from one list of values per column."""
    return spark.createDataFrame(pa.table(columns))
