"""Read and profile the registry tables: canonical entities, aliases and curated overrides."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, StructType

from scoreloom.errors import InputError
from scoreloom.functions import jsons
from scoreloom.functions.sql import Sql, quote
from scoreloom.operators.relational import aggregate, project, union_by_name, unpivot
from scoreloom.runtime.session import apply_runtime_defaults
from scoreloom.sources.files import find_table, read_parquet

ALIAS_TABLE = "entity_aliases"
OVERRIDE_TABLE = "registry_overrides"

_COLUMNS = {
    ALIAS_TABLE: """id raw_value entity_type canonical_id source_config source_field status strategy
        confidence notes created_at updated_at""",
    "canonical_models": """id display_name developer org_id family architecture params_billions
        parents root_model_id lineage_origin_org_id open_weights release_date input_modalities
        output_modalities tags metadata review_status""",
    "canonical_benchmarks": """id display_name description dataset_repo parent_benchmark_id tags
        metadata review_status""",
    "canonical_metrics": """id display_name metric_kind metric_unit score_type lower_is_better
        min_score max_score metadata review_status""",
    "canonical_orgs": """id display_name parent_org_id website hf_org kind tags metadata
        review_status""",
    "eval_harnesses": "id display_name version fork_url metadata review_status",
    "canonical_families": """id display_name category benchmark_ids primary_benchmark_key
        folder_aliases composite_keys tags metadata review_status""",
    "canonical_composites": """id display_name category source_configs family_id tags metadata
        review_status""",
    OVERRIDE_TABLE: "kind subject replacement",
}

# Data types of the non-string columns.
_TYPES = {
    "confidence": "double",
    "params_billions": "double",
    "open_weights": "boolean",
    "lower_is_better": "boolean",
    "min_score": "double",
    "max_score": "double",
}

# String columns that are expected to contain a JSON array.
JSON_LIST_COLUMNS = (
    "parents",
    "input_modalities",
    "output_modalities",
    "tags",
    "benchmark_ids",
    "folder_aliases",
    "composite_keys",
    "source_configs",
)

# Declared schema of each table, as a mapping from column name to data type.
SCHEMAS = {
    table: {column: _TYPES.get(column, "string") for column in columns.split()}
    for table, columns in _COLUMNS.items()
}
ENTITY_TABLES = tuple(table for table in SCHEMAS if table != OVERRIDE_TABLE)


def read_registry_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a registry table in its declared schema. A missing table is read as empty."""
    location = find_table(apply_runtime_defaults(spark), folder, table)
    raw_df = (
        spark.range(0).drop("id") if location is None else read_parquet(spark, location)
    )
    return conform_to_schema(raw_df, SCHEMAS[table])


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Cast the declared columns, add missing ones as typed nulls and drop all others."""
    input_types = {field.name: field.dataType for field in df.schema}

    def column_expr(column: str) -> Sql:
        if column not in input_types:
            return "NULL"
        is_nested = isinstance(input_types[column], ArrayType | MapType | StructType)
        return jsons.to_text(column) if is_nested else column

    return project(
        df, **{name: f"CAST({column_expr(name)} AS {schema[name]})" for name in schema}
    )


def require_aliases(aliases: DataFrame) -> None:
    """Raise ``InputError`` if there are no aliases, or the run would silently resolve no names."""
    if aliases.select("id").isEmpty():
        raise InputError(f"the registry's table {ALIAS_TABLE} is missing or empty")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each declared column's type, null count and, for JSON arrays, malformed count."""
    return union_by_name(*(_profile_table(name, df) for name, df in tables.items()))


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    aggregations = {"row_count": "count(*)"}
    column_profiles = []
    for column, data_type in SCHEMAS[table].items():
        aggregations[f"filled_{column}"] = f"count({column})"
        malformed_count = "bigint(NULL)"
        if column in JSON_LIST_COLUMNS:
            aggregations[f"lists_{column}"] = (
                f"count({jsons.array_at(jsons.parse(column))})"
            )
            malformed_count = f"filled_{column} - lists_{column}"
        column_profiles.append(
            {
                "table_name": quote(table),
                "column_name": quote(column),
                "data_type": quote(data_type),
                "row_count": "row_count",
                "null_count": f"row_count - filled_{column}",
                "malformed_count": malformed_count,
            }
        )
    return unpivot(aggregate(df, [], **aggregations), [], column_profiles)
