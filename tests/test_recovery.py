"""Test that records in other formats are recovered unchanged. All files are synthetic; some are deliberately malformed."""

import csv
import io
import json
from collections import defaultdict
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

import pytest

from lakeweir.jobs import recovery
from lakeweir.plans import validation
from lakeweir.sources.inputs import Inputs
from tests.support import rows

RECORDS = [
    {"note": "", "id": "EX1", "time": "2024-02-03T08:15:00.123Z", "amount": "5.60"},
    {
        "note": 'a,b;c|d "e" <&> $1 é',
        "id": "EX2",
        "time": "2024-02-04T08:15:00.000Z",
        "amount": "7",
    },
]


def make_delimited_text(delimiter: str, records=RECORDS) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(records[0]), delimiter=delimiter)
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def make_xml(render_element) -> str:
    return (
        '<?xml version="1.0"?>\n<!-- export -->\n<rows>\n'
        + "\n".join(map(render_element, RECORDS))
        + "\n</rows>\n"
    )


WELL_FORMED_FILES = {
    "comma": ("delimited", "\ufeff" + make_delimited_text(",")),
    "semicolon": ("delimited", make_delimited_text(";")),
    "tab": ("delimited", make_delimited_text("\t")),
    "bar": ("delimited", make_delimited_text("|")),
    "attributes": (
        "xml",
        make_xml(
            lambda r: "<row "
            + " ".join(f"{k}={quoteattr(v)}" for k, v in r.items())
            + "/>"
        ),
    ),
    "children": (
        "xml",
        make_xml(
            lambda r: "<item>"
            + "".join(f"<{k}>{escape(v)}</{k}>" for k, v in r.items())
            + "</item>"
        ),
    ),
    "array": ("json", json.dumps(RECORDS, indent=2)),
    "indented": ("json", "".join(json.dumps(record, indent=2) for record in RECORDS)),
}


def recover_files(spark, files: dict[str, str]):
    rejected_files = [(key, "bad_extension", content) for key, content in files.items()]
    return recovery.recover_records(
        spark.createDataFrame(
            rejected_files, "object_key string, reason string, content string"
        )
    )


@pytest.fixture(scope="module")
def from_whole_files(spark):
    recovered_df = recover_files(
        spark, {key: content for key, (_, content) in WELL_FORMED_FILES.items()}
    )
    return recovered_df.orderBy("record_no").collect()


@pytest.mark.parametrize("key", WELL_FORMED_FILES)
def test_records_round_trip_through_each_format(from_whole_files, key):
    recovered_rows = [row for row in from_whole_files if row.object_key == key]
    assert [json.loads(row.record) for row in recovered_rows] == RECORDS
    assert [(row.expenseid, row.total) for row in recovered_rows] == [
        ("EX1", "5.60"),
        ("EX2", "7"),
    ]
    schema = "note string, id string, time timestamp, amount double"
    assert {(row.file_format, row.file_schema) for row in recovered_rows} == {
        (WELL_FORMED_FILES[key][0], schema)
    }


def test_recovery_reports_unparseable_content(spark):
    files = {
        "clean lines": '{"id":"1"}\n',
        "cut line": '<html>timeout</html>\n{"a":{"id":"inner"},"b":"cu\n{"id":"2"}',
        "empty": " \n",
        "line break": make_delimited_text(",", [{"id": "3", "note": "two\nlines"}]),
        "mixed array": '[null, "x", {"id":"9"}]',
        "no header": "4;5",
        "prose": "nothing to see",
        "short row": "id;total\n6\nid;total\n7;8",
    }
    assert rows(
        recover_files(spark, files),
        "object_key",
        "file_format",
        "record_no",
        "record",
        "unread_text",
    ) == [
        ("cut line", "json", 1, None, "<html>timeout</html>"),
        ("cut line", "json", 2, None, '{"a":{"id":"inner"},"b":"cu'),
        ("cut line", "json", 3, '{"id":"2"}', None),
        ("empty", "empty", None, None, None),
        ("line break", "delimited", 1, '{"id":"3","note":"two\\nlines"}', None),
        ("mixed array", "json", 1, None, "null"),
        ("mixed array", "json", 2, None, '"x"'),
        ("mixed array", "json", 3, '{"id":"9"}', None),
        ("no header", "delimited", 1, '{"column_1":"4","column_2":"5"}', None),
        ("prose", "unknown", None, None, None),
        ("short row", "delimited", 1, None, "6"),
        ("short row", "delimited", 2, '{"id":"7","total":"8"}', None),
    ]


def test_recovers_all_records_from_large_and_single_line_files(spark):
    records = RECORDS * 10_000
    files = {
        "array": json.dumps(records),
        "csv": make_delimited_text(",", records),
        "xml": "<rows>" + '<row id="1" total="2"/>' * len(records) + "</rows>",
    }
    counts_df = (
        recover_files(spark, files)
        .dropna(subset="record")
        .groupBy("object_key")
        .count()
    )
    assert rows(counts_df) == [(key, len(records)) for key in files]


def parse_with_stdlib(content: str) -> list[dict] | None:
    """Parse an XML, JSON or delimited export into records, or return None if strict parsing fails."""
    try:
        if content.lstrip().startswith("<"):
            return [
                row.attrib | {field.tag: field.text or "" for field in row}
                for row in ElementTree.fromstring(content)
            ]
        if content.lstrip().startswith("["):
            return [
                item
                for item in json.loads(content, parse_float=str, parse_int=str)
                if isinstance(item, dict)
            ]
        delimiter = max(",;\t", key=content.partition("\n")[0].count)
        header, *body = csv.reader(
            io.StringIO(content, newline=""), delimiter=delimiter, strict=True
        )
        return [
            dict(zip(header, cells))
            for cells in body
            if len(cells) == len(header) and cells != header
        ]
    except (ValueError, csv.Error, ElementTree.ParseError):
        return None


def test_recovered_sample_exports_match_stdlib_parsers(spark, sample_dir):
    fields = ["expenseid", "seller", "category", "time", "total"]
    actual = defaultdict(list)
    validated_df = validation.validate_recovered_exports(spark, sample_dir).filter(
        "corrupt_line IS NULL"
    )
    for key, _, *field_values in rows(validated_df, "object_key", "record_no", *fields):
        actual[key].append(field_values)
    exports = {
        key: text.removeprefix("\ufeff")
        for key, _, text in rows(Inputs(spark, sample_dir)["refused_files"])
    }
    expected = {
        key: [[record.get(field) for field in fields] for record in records]
        for key, content in exports.items()
        if (records := parse_with_stdlib(content))
    }
    assert len(expected) > 0.8 * len(exports)
    assert {key: actual[key] for key in expected} == expected
    assert validated_df.filter("route = 'valid'").count() > validated_df.count() / 2
