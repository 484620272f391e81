"""Strict JSON parsing against a schema, rejecting invalid input that `from_json` alone accepts."""

import re
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OPTIONS = """map(
    'columnNameOfCorruptRecord', '_corrupt', 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"""
# The key is random so that input can't inject it to extend or close the wrapper object it is parsed in.
_WRAPPER_KEY = f"_{uuid.uuid4().hex}"
# Matches a Unicode-escaped letter, which would let a key bypass the patterns below.
_ESCAPED_LETTER = r"\\u00[4-7]"


def with_json_object(rows: DataFrame, text: str, shape: str, name: str) -> DataFrame:
    """Parse column `text` into struct `name`; null unless it is exactly one JSON object matching DDL schema `shape`.

    Fields may be absent or null, and unknown keys are ignored.
    """

    def build_parse_sql(fields: str) -> str:
        # Spark stops reading after the first JSON value. To detect trailing content, wrap the text in an array
        # followed by a sentinel: anything after the value prevents the sentinel from being the second element.
        wrapped = f"""concat('{{"{_WRAPPER_KEY}":[', {text}, ',{{"{_WRAPPER_KEY}":true}}]}}')"""
        schema = f"{_WRAPPER_KEY} array<struct<{fields}, {_WRAPPER_KEY} boolean>>, _corrupt string"
        return f"from_json({wrapped}, '{schema}', {_OPTIONS})"

    def to_json_sql(value: str) -> str:
        return f"to_json({value}, map('ignoreNullFields', 'false'))"

    is_valid = f"get({_WRAPPER_KEY}, 1).{_WRAPPER_KEY} AND _corrupt IS NULL"
    if patterns := _non_text_leaf_patterns(shape):
        # Spark coerces any JSON value into a string field. Reparsing the leaf fields as variants detects this, but
        # is slow, so it only runs on rows where a pattern suggests a type mismatch.
        needs_type_check = " OR ".join(
            f"{text} RLIKE r'{pattern}'" for pattern in [*patterns, _ESCAPED_LETTER]
        )
        variant_sql = (
            f"{build_parse_sql(shape.replace('string', 'variant'))}.{_WRAPPER_KEY}"
        )
        is_valid += f" AND IF({needs_type_check}, {to_json_sql(_WRAPPER_KEY)} = {to_json_sql(variant_sql)}, true)"
    value = F.when(F.expr(is_valid), F.get(_WRAPPER_KEY, 0).dropFields(_WRAPPER_KEY))
    # Parsing inside a generator stops the optimizer from duplicating the parse in every filter and column that uses it.
    return rows.selectExpr("*", f"inline(array({build_parse_sql(shape)}))").select(
        *rows.columns, value.alias(name)
    )


def _non_text_leaf_patterns(shape: str) -> list[str]:
    """Return one type-mismatch regex per string leaf, as Java finds a literal prefix faster than an alternation."""
    valid_array_prefix = r'\[(?:[\s,]++|null|"(?:[^"\\]++|\\.)*+")*+'
    return [
        *(rf'"{name}"\s*+:\s*+[^"n]' for name in re.findall(r"(\w+) string", shape)),
        *(
            rf'"{name}"\s*+:\s*+{valid_array_prefix}[^\]]'
            for name in re.findall(r"(\w+) array<string>", shape)
        ),
    ]
