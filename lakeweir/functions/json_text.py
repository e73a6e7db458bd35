"""Parse JSON objects with an unknown schema while preserving their raw values.

Spark's built-in readers are too lenient for validation: they ignore text after the closing brace,
rewrite ``1.50`` as ``1.5``, and cannot distinguish ``"1"`` from ``1`` in a string column. They are also too strict,
rejecting deep nesting and long numbers. Typical shallow records take a fast path that uses Spark's parser
and a single regex. Anything it rejects falls back to a slower parser without those limits.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    btrim,
    coalesce,
    concat,
    element_at,
    from_json,
    json_object_keys,
    left,
    length,
    lit,
    ltrim,
    map_entries,
    map_from_arrays,
    nullif,
    regexp_extract_all,
    reverse,
    size,
    str_to_map,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from lakeweir.functions.columns import ColumnOrName, bind, column, first_matching_label

# These patterns also reject input that Spark's parser accepts: single quotes, and control characters in strings.
STRING = (
    r'"(?>[^"\\\x00-\x1f]*)(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*)*+"'
)
NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
TOKEN = rf"{STRING}|[\[\]{{}}:,]|{NUMBER}|true|false|null"
_WHITESPACE_CHARS = " \t\r\n"
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_SHALLOW_CONTAINER = reduce(
    lambda inner, _: rf"""[\[{{](?:[^\[\]{{}}"']+|{STRING}|{inner})*+[\]}}]""",
    range(6),
    "(?!)",
)
_MEMBER = rf"\G{_WHITESPACE_PATTERN}[{{,]{_WHITESPACE_PATTERN}{STRING}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}({STRING}|[-+.\w]++|{_SHALLOW_CONTAINER}){_WHITESPACE_PATTERN}(?=,|\}}{_WHITESPACE_PATTERN}\z)"

# Parser transition table: maps the state on top of the stack and the next token to the states that replace it.
# States name what is expected next: an object's First name, Name, Colon, Value or Rest; an array's Head, Element or Tail.
# Each token is encoded as its first character, with 0 for any number, boolean or null.
_GRAMMAR = """
    F"=C F}= N"=C C:=V V"=R V0=R V{=FR V[=HR R,=N R}=
    H]= H"=T H0=T H{=FT H[=HT E"=T E0=T E{=FT E[=HT T,=E T]=
"""


def members(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map of field name to raw JSON value, keeping the last value for duplicate names.

    Return null unless the text is exactly one valid JSON object.
    """
    text = column(text)

    def to_map(parsed: Column) -> Column:
        names, values = parsed["names"], parsed["values"]
        distinct_names = array_distinct(names)
        last_values = transform(
            distinct_names,
            lambda name: element_at(
                values, -array_position(reverse(names), name).cast("int")
            ),
        )
        map_if_unique = when(
            size(distinct_names) == size(names), map_from_arrays(names, values)
        )
        return map_if_unique.otherwise(map_from_arrays(distinct_names, last_values))

    def null_if_incomplete(parsed: Column) -> Column:
        return when(
            size(parsed["names"]) == nullif(size(parsed["values"]), lit(0)), parsed
        )

    shallow_parse = struct(
        json_object_keys(text).alias("names"),
        regexp_extract_all(text, lit(_MEMBER), 1).alias("values"),
    )
    return bind(
        coalesce(
            bind(shallow_parse, null_if_incomplete),
            bind(btrim(text, lit(_WHITESPACE_CHARS)), _parse_nested_object),
        ),
        to_map,
    )


def _parse_nested_object(text: Column) -> Column:
    """Parse a whitespace-trimmed JSON object into ``names`` and ``values`` using a stack-based state machine."""
    transitions = str_to_map(lit(" ".join(_GRAMMAR.split())), lit(" "), lit("="))

    def make_state(stack: Column, tokens_read: Column, boundaries: Column) -> Column:
        return struct(
            stack.alias("stack"), tokens_read.alias("read"), boundaries.alias("cuts")
        )

    def consume_token(state: Column, token: Column) -> Column:
        stack = state["stack"]
        tokens_read = state["read"] + 1
        boundaries = state["cuts"]
        token_type = translate(
            left(ltrim(token, lit(_WHITESPACE_CHARS)), lit(1)),
            "-123456789tfn",
            "0" * 13,
        )
        next_states = try_element_at(
            transitions, concat(left(stack, lit(1)), token_type)
        )
        updated_boundaries = when(stack == "R", array_append(boundaries, tokens_read))
        return make_state(
            concat(next_states, substr(stack, lit(2))),
            tokens_read,
            updated_boundaries.otherwise(boundaries),
        )

    def parse_tokens(tokens: Column) -> Column:
        def extract_value(boundary: Column, next_boundary: Column) -> Column:
            return ltrim(
                array_join(
                    F.slice(tokens, boundary + 3, next_boundary - boundary - 3), ""
                ),
                lit(_WHITESPACE_CHARS),
            )

        def build_result(final_state: Column) -> Column:
            starts, ends = (
                F.slice(final_state["cuts"], start, size(final_state["cuts"]) - 1)
                for start in (1, 2)
            )
            names = transform(
                starts,
                lambda boundary: as_text(
                    ltrim(tokens[boundary], lit(_WHITESPACE_CHARS))
                ),
            )
            is_complete = (final_state["stack"] == "") & (
                length(array_join(tokens, "")) == length(text) - 1
            )
            return when(
                is_complete,
                struct(
                    names.alias("names"),
                    zip_with(starts, ends, extract_value).alias("values"),
                ),
            )

        return aggregate(
            tokens, make_state(lit("F"), lit(0), lit([0])), consume_token, build_result
        )

    body_tokens = regexp_extract_all(
        substr(text, lit(2)), lit(rf"\G{_WHITESPACE_PATTERN}(?:{TOKEN})"), 0
    )
    return when(
        text.startswith("{") & text.endswith("}"), bind(body_tokens, parse_tokens)
    )


def serialize_object(fields: Column) -> Column:
    """Serialize a map returned by :func:`members` to a JSON string."""

    def serialize_member(entry: Column) -> Column:
        name = btrim(to_json(array(entry["key"])), lit("[]"))
        return concat(name, lit(":"), entry["value"])

    return concat(
        lit("{"),
        array_join(transform(map_entries(fields), serialize_member), ","),
        lit("}"),
    )


def is_object(value: Column) -> Column:
    return value.startswith("{")


def json_type(value: Column) -> Column:
    """Return the value's JSON type: ``string``, ``object``, ``array``, ``null``, ``boolean`` or ``number``."""
    return first_matching_label(
        string=value.startswith('"'),
        object=is_object(value),
        array=value.startswith("["),
        null=value == "null",
        boolean=value.isin("true", "false"),
        number=value.isNotNull(),
    )


def as_text(value: Column) -> Column:
    """Unquote and unescape JSON strings, convert JSON null to SQL null, and leave other values unchanged."""
    return (
        when(~value.startswith('"'), when(value != "null", value))
        .when(
            value.contains("\\"),
            from_json(concat(lit("["), value, lit("]")), "array<string>")[0],
        )
        .otherwise(substring_index(substring_index(value, '"', 2), '"', -1))
    )


def as_type(value: Column, data_type: DataType) -> Column:
    """Cast a raw JSON value to ``data_type``, returning null if it is incompatible.

    For numeric types, ``true`` becomes 1 and ``false`` becomes 0. Strings are never coerced to numbers.
    """
    if isinstance(data_type, StringType):
        return as_text(value)
    if isinstance(data_type, BooleanType):
        return when(value.isin("true", "false"), value == "true")
    if isinstance(data_type, NumericType):
        return (
            when(value == "true", "1")
            .when(value == "false", "0")
            .otherwise(value)
            .try_cast(data_type)
        )
    if isinstance(data_type, StructType):

        def to_struct(fields: Column) -> Column:
            return struct(
                *[as_type(fields[f.name], f.dataType).alias(f.name) for f in data_type]
            )

        return when(is_object(value), bind(members(value), to_struct))
    if isinstance(data_type, (ArrayType, MapType)):
        return from_json(value, data_type)
    return as_text(value).try_cast(data_type)
