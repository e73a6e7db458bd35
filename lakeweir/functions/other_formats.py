"""Parse delimited text and XML with an unknown schema into records.

Spark's CSV and XML readers require one dialect and schema for a whole directory. These vary between
rejected files, so the expressions here infer them per file.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    array_union,
    concat,
    forall,
    from_xml,
    greatest,
    length,
    lit,
    map_from_entries,
    map_keys,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    transform,
    trim,
    when,
)

from lakeweir.functions.columns import bind

DELIMITERS = (",", ";", "\t", "|")

_QUOTED_FIELD = r'"(?:[^"]+|"")*+"'
_ATTRIBUTES = r"""(?:\s+[\w:.-]+\s*=\s*(?:"[^"]*"|'[^']*'))*+\s*"""
_ELEMENT = rf"(?s)<([\w:.-]+)({_ATTRIBUTES})(?:/>|>(.*?)</\1\s*>)"
_XML_IGNORED_MARKUP = r"(?s)<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>]*>"


def split_delimited_rows(content: Column) -> Column:
    """Split delimited text into non-blank rows. Quoted cells may contain line breaks."""
    rows = regexp_extract_all(
        content, lit(rf'(?:[^"\r\n]+|(?<![^,;\t|\r\n]){_QUOTED_FIELD}|")++'), 0
    )
    return F.filter(rows, lambda row: trim(row) != "")


def detect_delimiter(header: Column) -> Column:
    """Return the most frequent delimiter outside quotes, or null if there is none."""
    unquoted_text = regexp_replace(header, _QUOTED_FIELD, "")
    counts = [
        struct(
            regexp_count(unquoted_text, lit(f"[{delimiter}]")).alias("count"),
            lit(delimiter).alias("mark"),
        )
        for delimiter in DELIMITERS
    ]
    return bind(greatest(*counts), lambda best: when(best["count"] > 0, best["mark"]))


def split_cells(row: Column, delimiter: Column) -> Column:
    """Split a row into cells and unquote them."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.rlike(rf"\A{_QUOTED_FIELD}\z"), unescaped).otherwise(cell)

    pattern = replace(lit(rf"[#]({_QUOTED_FIELD}(?![^#])|[^#]*)"), lit("#"), delimiter)
    return transform(regexp_extract_all(concat(delimiter, row), pattern, 1), unquote)


def is_header(names: Column) -> Column:
    """Check whether cells look like column names: unique, and each starting with a letter or underscore."""
    all_names_valid = forall(names, lambda name: name.rlike(r"\A\s*[\p{L}_]"))
    return all_names_valid & (size(array_distinct(names)) == size(names))


def extract_xml_records(content: Column) -> Column:
    """Extract the direct children of the root element."""
    body = regexp_extract(
        regexp_replace(content, _XML_IGNORED_MARKUP, ""),
        rf"(?s)\A\s*<[\w:.-]+{_ATTRIBUTES}>(.*)",
        1,
    )
    return regexp_extract_all(body, lit(_ELEMENT), 0)


def parse_xml_fields(element: Column) -> Column:
    """Parse an element's attributes and child elements into a map, returning null if it is malformed."""
    # Spark only parses an element as a map if it has a known name and at least one child.
    wrapped = regexp_replace(
        element, _ELEMENT, "<row><record$2>$3<_end>1</_end></record></row>"
    )
    options = {
        "attributePrefix": "",
        "valueTag": "text",
        "ignoreSurroundingSpaces": "false",
    }
    fields = from_xml(wrapped, "record map<string,string>", options)["record"]
    # The parsed map is unordered, so restore its keys to document order.
    document_order = regexp_extract_all(element, lit(r"(?<=[<\s])[\w:.-]+"), 0)

    def restore_field_order(field_map: Column) -> Column:
        unordered_names = array_remove(map_keys(field_map), "_end")
        names = array_union(
            array_intersect(document_order, unordered_names), unordered_names
        )
        return map_from_entries(
            transform(names, lambda name: struct(name, field_map[name]))
        )

    return bind(fields, restore_field_order)
