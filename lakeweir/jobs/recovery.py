"""Recovery: inspect the files that intake rejects and extract any parseable records.

``files_df`` has one row per file, with ``object_key``, ``last_modified`` and the file's text in ``content``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_and,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    forall,
    get,
    lit,
    lower,
    ltrim,
    map_filter,
    map_from_arrays,
    map_values,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    trim,
    when,
)
from pyspark.sql.types import NumericType

from lakeweir.feeds import Feed
from lakeweir.functions import json_text, keys, other_formats
from lakeweir.functions.columns import first_matching_label, null_if_empty
from lakeweir.jobs import intake
from lakeweir.jobs.validation import CORRUPT, FAILED_RULES, validate_json_lines
from lakeweir.operators.fields import with_columns_evaluated_once
from lakeweir.operators.joins import lookup_join
from lakeweir.operators.json_shapes import pieces_of
from lakeweir.operators.rules import AMOUNT_PATTERN
from lakeweir.sources.json_lines import non_blank_lines, split_lines
from lakeweir.storage import materialize

# Alternative column names that other exports use for the fields that identify an expense.
EXPENSE_ALIASES = {
    "expenseid": ("expenseid", "expense_id", "id", "ref"),
    "time": ("time", "date"),
    "total": ("total", "amount"),
}
_FILE_COLUMNS = ("object_key", "reason", "file_format", "delimiter")
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def refused_files(files_df: DataFrame, allow_list_df: DataFrame) -> DataFrame:
    """Return the landing zone files that intake would reject, with the ``reason``."""
    routed_df = intake.route(
        files_df.filter(keys.is_in_landing_zone()), allow_list_df, time="last_modified"
    )
    return routed_df.dropna(subset="reason").select("object_key", "reason", "content")


def triage_files(rejected_df: DataFrame, feed: Feed) -> DataFrame:
    """Count the lines, JSON objects and valid records in each file, regardless of its extension."""
    failed_rules = col(FAILED_RULES)
    validated_df = validate_json_lines(split_lines(rejected_df), feed).select(
        "object_key", "reason", FAILED_RULES
    )
    counts_df = (
        validated_df.unionByName(rejected_df.drop("content"), allowMissingColumns=True)
        .groupBy("object_key", "reason")
        .agg(
            count(failed_rules).alias("lines"),
            count_if(failed_rules != CORRUPT).alias("json_lines"),
            count_if(failed_rules == "").alias("valid_records"),
        )
    )
    line_count = col("lines")
    json_count = col("json_lines")
    content_kind = first_matching_label(
        "mixed",
        empty=line_count == 0,
        json_lines=json_count == line_count,
        not_json=json_count == 0,
    )
    return counts_df.withColumn("content_kind", content_kind)


def recover_records(
    rejected_df: DataFrame, aliases: Mapping[str, Sequence[str]] = EXPENSE_ALIASES
) -> DataFrame:
    """Extract records from the files that are not well-formed JSON Lines.

    Each row has the ``file_format`` (``json``, ``xml`` or ``delimited``), the ``file_schema`` inferred from all
    of the file's values, the ``record`` as JSON, and a column for each of the ``aliases``. Unparseable records
    are kept in ``unread_text``. A file without records yields one row, with format ``empty`` or ``unknown``.
    """
    lines = non_blank_lines("content")
    is_json_lines = (size(lines) > 0) & forall(
        lines, lambda line: json_text.members(line).isNotNull()
    )
    non_json_lines_df = with_columns_evaluated_once(
        rejected_df, clean=is_json_lines
    ).filter(~col("clean"))
    records_df = materialize(
        _parse_raw_records(_split_raw_records(_detect_file_format(non_json_lines_df)))
    )

    fields = col("fields")

    def get_field(name: str) -> Column:
        return get(
            map_values(map_filter(fields, lambda key, _: lower(trim(key)) == name)), 0
        )

    return lookup_join(
        records_df, _infer_file_schemas(records_df), ["object_key"]
    ).select(
        *_FILE_COLUMNS,
        "file_schema",
        "record_no",
        "record",
        *[
            coalesce(*map(get_field, names)).alias(column)
            for column, names in aliases.items()
        ],
        "unread_text",
    )


def as_json_lines(recovered_df: DataFrame, feed: Feed) -> DataFrame:
    """Convert recovered records to JSON lines for validation. Unparseable records become corrupt lines.

    Delimited text and XML are untyped, so fields declared numeric are unquoted if they are valid JSON numbers.
    """
    numeric_fields = [
        field.name for field in feed.schema if isinstance(field.dataType, NumericType)
    ]

    def coerce_numeric(name: Column, value: Column) -> Column:
        is_number = name.isin(numeric_fields) & value.rlike(
            rf'\A"{json_text.NUMBER}"\z'
        )
        return when(is_number, btrim(value, lit('"'))).otherwise(value)

    coerced_record = json_text.serialize_object(
        transform_values(json_text.members("record"), coerce_numeric)
    )
    line = coalesce(
        when(col("file_format") != "json", coerced_record), "record", "unread_text"
    )
    records_df = recovered_df.dropna(subset="record_no")
    return records_df.select(
        "object_key",
        col("record_no").cast("long").alias("position"),
        line.alias("line"),
    )


def _detect_file_format(files_df: DataFrame) -> DataFrame:
    """Detect each file's ``file_format`` by trying to parse it as JSON, XML and delimited text."""
    content = ltrim("content", lit(_BYTE_ORDER_MARK))
    parsed_df = with_columns_evaluated_once(
        files_df,
        objects=pieces_of(content),
        elements=other_formats.extract_xml_records(content),
        rows=other_formats.split_delimited_rows(content),
    )
    first_row = get("rows", 0)
    delimiter = other_formats.detect_delimiter(first_row)
    file_format = first_matching_label(
        "unknown",
        empty=size("rows") == 0,
        xml=size("elements") > 0,
        json=exists("objects", lambda text: size(json_text.members(text)) > 0),
        delimited=~first_row.rlike(r"\A\s*[{\[<]") & delimiter.isNotNull(),
    )
    detected_df = with_columns_evaluated_once(
        parsed_df.drop("content"), file_format=file_format
    )
    return detected_df.withColumn(
        "delimiter", when(col("file_format") == "delimited", delimiter)
    )


def _split_raw_records(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per raw record (``piece``), with the column ``names`` for delimited files."""
    file_format = col("file_format")
    first_cells = col("first_cells")
    has_header = other_formats.is_header(first_cells)
    default_names = transform(
        first_cells, lambda _, index: concat(lit("column_"), index + 1)
    )
    # Remove every occurrence of the header, because paginated exports repeat it.
    data_rows = when(has_header, array_remove("rows", get("rows", 0))).otherwise(
        col("rows")
    )
    raw_records = when(file_format == "xml", col("elements")).when(
        file_format == "json", col("objects")
    )
    split_df = files_df.withColumn(
        "first_cells", other_formats.split_cells(get("rows", 0), col("delimiter"))
    ).select(
        *_FILE_COLUMNS,
        when(has_header, first_cells).otherwise(default_names).alias("names"),
        raw_records.when(file_format == "delimited", data_rows).alias("pieces"),
    )
    return split_df.select(
        *_FILE_COLUMNS, "names", posexplode_outer("pieces").alias("index", "piece")
    )


def _parse_raw_records(raw_records_df: DataFrame) -> DataFrame:
    raw_record = col("piece")
    file_format = col("file_format")
    cells = other_formats.split_cells(raw_record, col("delimiter"))
    fields = (
        when(
            file_format == "json",
            transform_values(
                json_text.members(raw_record), lambda _, value: json_text.as_text(value)
            ),
        )
        .when(file_format == "xml", other_formats.parse_xml_fields(raw_record))
        .when(size(cells) == size("names"), map_from_arrays("names", cells))
    )
    is_corrupt = col("fields").isNull()
    return with_columns_evaluated_once(raw_records_df, fields=fields).select(
        *_FILE_COLUMNS,
        (col("index") + 1).alias("record_no"),
        "fields",
        when(is_corrupt, None)
        .when(file_format == "json", raw_record)
        .otherwise(to_json("fields"))
        .alias("record"),
        when(is_corrupt, raw_record).alias("unread_text"),
    )


def _infer_file_schemas(records_df: DataFrame) -> DataFrame:
    """Infer each file's schema, preserving field order and using the narrowest type that fits each field."""
    value = null_if_empty("value")
    data_type = first_matching_label(
        "string",
        bigint=bool_and(value.rlike(r"\A[+-]?[0-9]{1,18}\z")),
        double=bool_and(value.rlike(rf"\A{AMOUNT_PATTERN}\z")),
        boolean=bool_and(value.isin("true", "false")),
        timestamp=bool_and(
            value.rlike(
                r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9:.]+(Z|[+-][0-9:]+)?)?\z"
            )
        ),
    )
    columns_df = (
        records_df.select("object_key", posexplode("fields"))
        .groupBy("object_key", "key")
        .agg(
            struct(F.min("pos"), concat_ws(" ", "key", data_type).alias("text")).alias(
                "column"
            )
        )
    )
    ordered_columns = sort_array(collect_list("column"))["text"]
    return columns_df.groupBy("object_key").agg(
        array_join(ordered_columns, ", ").alias("file_schema")
    )
