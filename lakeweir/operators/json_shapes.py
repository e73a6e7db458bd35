"""Infer the nested fields of JSON objects and split loosely formatted text into JSON fragments."""

import json
import re
from collections.abc import Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    regexp_substr,
    schema_of_variant,
    sha2,
    transform,
    try_parse_json,
    when,
)

from lakeweir.functions import json_text

_TOKEN = re.compile(json_text.TOKEN)
_KIND_BY_FIRST_CHAR = {
    '"': "string",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_SHAPE_TYPE = pa.list_(
    pa.struct([("steps", pa.list_(pa.string())), ("kind", pa.string())])
)
_BRACKET_OR_QUOTE = re.compile(rf"""{json_text.STRING}|[\[\]{{}}"']""")
_SCALAR_ELEMENT = (
    rf"(?:{json_text.STRING}|{json_text.NUMBER}|true|false|null)(?=\s*[,\]])"
)
_FALLBACK_FRAGMENT = re.compile(rf"{_SCALAR_ELEMENT}|[^\r\n]+")
_FRAGMENT_SEPARATOR = re.compile(r"[\s,\[\]]*")


def count_shapes(lines: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count ``records`` by JSON ``shape`` and ``group_cols``, excluding corrupt lines.

    A shape lists an object's fields as ``(steps, kind)``: the field's path segments and its JSON type,
    with ``integer`` for numbers that fit a bigint. Arrays are not traversed.

    Lines with the same structure are reduced to one sample before the shuffle, and only those samples
    are parsed by the UDF. The same shape may appear in several output rows.
    """

    @arrow_udf("array<struct<steps: array<string>, kind: string>>")
    def infer_shapes(objects: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(_walk_fields(_parse_type_tree(text)))
                for text in objects.to_pylist()
            ],
            _SHAPE_TYPE,
        )

    samples = lines.groupBy(*group_cols, _shape_signature("line")).agg(
        F.min("line").alias("line"), count("*").alias("records")
    )
    return samples.filter(json_text.members("line").isNotNull()).select(
        *group_cols, infer_shapes("line").alias("shape"), "records"
    )


def to_dotted_path(segments: Column) -> Column:
    return array_join(segments, ".")


def count_leaves(lines: DataFrame) -> DataFrame:
    """Count the ``records`` in which each dotted ``path`` holds a value that is neither null nor an object."""
    leaves = F.filter("shape", lambda field: ~field["kind"].isin("null", "object"))
    paths = array_distinct(
        transform(leaves, lambda field: to_dotted_path(field["steps"]))
    )
    path_counts = count_shapes(lines).select(explode(paths).alias("path"), "records")
    return path_counts.groupBy("path").agg(F.sum("records").alias("records"))


def pieces_of(text: Column) -> Column:
    """Split arbitrary text into top-level JSON objects and any scalar values or lines between them.

    The objects may be newline-delimited, pretty-printed over several lines, or elements of an array.
    """

    @arrow_udf("array<string>")
    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(_split_fragments(value.as_py() or "")) for value in texts],
            pa.list_(pa.string()),
        )

    return split_texts(text)


def _shape_signature(line_col: str) -> Column:
    """Build a grouping key that two lines share only if they have the same shape or are both corrupt.

    A random sentinel field, which the line cannot forge, is appended so that trailing text changes the
    result. If Spark cannot infer a line's schema, or might overflow its stack doing so, the line's hash
    is used instead, so it groups only with exact duplicates.
    """
    wrapped = concat(lit('{"line":'), line_col, lit(f',"end_{uuid4().hex}":0}}'))
    too_many_brackets = col(line_col).rlike(r"\A(?:[^\[{]*+[\[{]){200}")
    schema = when(~too_many_brackets, schema_of_variant(try_parse_json(wrapped)))
    # Spark decodes field names in the JVM's default charset, so distinct names may collide once garbled.
    return coalesce(
        regexp_substr(schema, lit(r"\A[^\x{FFFD}]*\z")), sha2(line_col, 256)
    )


def _parse_type_tree(valid_json: str) -> dict:
    """Parse a valid JSON object into nested dicts of leaf types. Unlike ``json.loads``, this never recurses."""
    stack, name, array_depth = [{}], "", 0
    for token in _TOKEN.findall(valid_json):
        if array_depth or token in ":,":
            pass
        elif token == "}":
            stack.pop()
        elif name is None:
            name = json.loads(token).encode(errors="replace").decode()
        else:
            value = stack[-1][name] = {} if token == "{" else _infer_kind(token)
            stack += [value] * (token == "{")
            name = None
        array_depth += (token == "[") - (token == "]")
    return stack[0][""]


def _infer_kind(token: str) -> str:
    is_integer = (
        len(token) <= 20
        and token.removeprefix("-").isdigit()
        and -(2**63) <= int(token) < 2**63
    )
    return "integer" if is_integer else _KIND_BY_FIRST_CHAR.get(token[0], "number")


def _walk_fields(tree: dict) -> Iterator[tuple[list[str], str]]:
    stack = [([], tree)]
    while stack:
        path, fields = stack.pop()
        for name, value in fields.items():
            if isinstance(value, dict):
                stack.append(([*path, name], value))
            yield [*path, name], "object" if isinstance(value, dict) else value


def _split_fragments(text: str) -> Iterator[str]:
    end = 0
    while (start := _FRAGMENT_SEPARATOR.match(text, end).end()) < len(text):
        end = (
            text[start] == "{" and _find_closing_bracket(text, start)
        ) or _FALLBACK_FRAGMENT.match(text, start).end()
        yield text[start:end]


def _find_closing_bracket(text: str, start: int) -> int | None:
    """Return the offset just past the bracket that closes the one at ``start``.

    Returns None if a malformed string or the end of the text comes first.
    """
    depth = 0
    for match in _BRACKET_OR_QUOTE.finditer(text, start):
        if match[0] in ('"', "'"):
            break
        depth += (match[0] in "[{") - (match[0] in "]}")
        if depth == 0:
            return match.end()
    return None
