"""Schema drift detection: compare the fields and types in API responses with the extraction schemas."""

import json
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from viewledger.extract.pages import (
    CHANNEL_ITEM_SCHEMA,
    PLAYLIST_RESPONSE_SCHEMA,
    VIDEO_RESPONSE_SCHEMA,
)
from viewledger.schemas import ENDPOINTS
from viewledger.session import register_pickle_by_value, create_small_dataframe
from viewledger.sources.folder import TableSource

_ENDPOINT_SCHEMAS = {
    "channels": f"items array<struct<{CHANNEL_ITEM_SCHEMA}>>",
    "playlists": PLAYLIST_RESPONSE_SCHEMA,
    "videos": VIDEO_RESPONSE_SCHEMA,
}
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_PROFILE_TYPE = pa.list_(
    pa.struct(
        {"path": pa.string(), "json_type": pa.string(), "occurrences": pa.int64()}
    )
)


def schema_drift(source: TableSource) -> DataFrame:
    """Profile successful responses, with one row per endpoint, `path` (e.g. `items[].snippet.title`) and `json_type`.

    Each row has occurrence and page counts, and first and last seen timestamps. `status` is 'expected', 'undeclared'
    if the path is not in the extraction schema, or 'retyped' if it is declared with a different type. Bodies that
    aren't a single JSON object are skipped, and requests logged more than once are deduplicated.
    """
    register_pickle_by_value(__name__)
    profile_udf = F.arrow_udf(
        _profile_bodies,
        "array<struct<path: string, json_type: string, occurrences: bigint>>",
    )
    profile_dfs = (
        source.read(table)
        .filter("http_status = 200")
        .select(request_key, "fetched_at", profile_udf("body").alias("profile"))
        .dropDuplicates([request_key])
        .select(F.lit(endpoint).alias("endpoint"), "fetched_at", F.inline("profile"))
        for endpoint, (table, request_key) in ENDPOINTS.items()
    )
    declared_fields = [
        (endpoint, *field)
        for endpoint, ddl in _ENDPOINT_SCHEMAS.items()
        for field in _walk_schema(DataType.fromDDL(ddl))
    ]
    declared_types = create_small_dataframe(
        source.spark,
        declared_fields,
        "endpoint string, path string, declared_type string",
    )
    status_expr = """CASE WHEN declared_type IS NULL THEN 'undeclared'
                     WHEN declared_type = json_type THEN 'expected' ELSE 'retyped' END"""
    return (
        reduce(DataFrame.union, profile_dfs)
        .groupBy("endpoint", "path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count("*").alias("pages"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .join(declared_types, ["endpoint", "path"], "left")
        .selectExpr("* EXCEPT (declared_type)", f"{status_expr} AS status")
    )


def _walk_schema(data_type: DataType, path: str = "") -> Iterator[tuple[str, str]]:
    if isinstance(data_type, StructType):
        yield from [(path, "object")] if path else []
        for field in data_type:
            yield from _walk_schema(
                field.dataType, f"{path}.{field.name}" if path else field.name
            )
    elif isinstance(data_type, ArrayType):
        yield path, "array"
        yield from _walk_schema(data_type.elementType, f"{path}[]")
    else:
        yield path, "string"


def _profile_bodies(bodies: pa.Array) -> pa.Array:
    """Count the values in each body by path and JSON type.

    This is a UDF because no built-in expression traverses arbitrarily nested JSON. Only the profiles are shuffled.
    """
    body_counts = (Counter(_walk_json(body)) for body in bodies.to_pylist())
    profiles = [
        [
            (path.encode(errors="replace"), json_type, n)
            for (path, json_type), n in counts.items()
        ]
        for counts in body_counts
    ]
    return pa.array(profiles, _PROFILE_TYPE)


def _walk_json(body: str | None) -> Iterator[tuple[str, str]]:
    try:
        # parse_constant=int rejects NaN and Infinity, which are not valid JSON.
        document = json.loads(body or "", parse_int=float, parse_constant=int)
    except (ValueError, RecursionError):
        return
    queue = list(document.items()) if isinstance(document, dict) else []
    for path, value in queue:
        yield path, _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            queue += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            queue += [(f"{path}[]", child) for child in value]
