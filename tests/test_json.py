"""Tests for reading, trimming and crawling JSON Lines. The corrupt lines are synthetic test data."""

import json
import random
import re
from collections import Counter

import pytest
from pyspark.sql.types import StructType

from lakeweir.feeds import EXPENSES
from lakeweir.functions import json_text
from lakeweir.jobs import crawler
from lakeweir.jobs.trimming import write_trimmed
from lakeweir.jobs.validation import validate_json_lines
from lakeweir.object_store import ObjectStore
from lakeweir.operators.fields import drop_json_paths, drop_paths
from lakeweir.operators.json_shapes import count_leaves, pieces_of
from lakeweir.sources import json_lines
from lakeweir.sources.file_listing import list_files
from lakeweir.sources.json_lines import (
    register_json_table,
    publish_strict_view,
    read_listed_lines,
    split_lines,
    to_records,
)
from tests.support import (
    evaluate_column_function,
    make_expense_line,
    rows,
    values,
    write_files,
)

EXTREME_VALUES = [
    *("[" * depth + "]" * depth for depth in (64, 65, 990, 2_000)),
    "9" * 5_000,
]


def parse_strict_json_object(line: str) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


@pytest.fixture(scope="module")
def damaged_lines():
    """Generate fuzzed test input by applying up to two random mutations to valid JSON lines."""
    seeds = [
        r'{"a":1.50,"b":"x\"}\\","c":[1, {"d":"]"}],"e":{"f":{"g":null}, "h":true}}',
        r""" { "a" : -1e3 , "a" : "it's" , "" : { } , "e.h" : 0, "e" : {"h" : 1} } """,
        "{}",
    ]
    mutations = [*"{}[]\",:'\\ \t0.eé", "", "", "NaN", "null", '"z":1', "/**/"]
    rng, lines = random.Random(3), []
    for _ in range(6000):
        line = rng.choice(seeds)
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(line) + 1)
            line = (
                line[:position]
                + rng.choice(mutations)
                + line[position + rng.randrange(2) :]
            )
        lines.append(line)
    return lines


def test_members_match_strict_parser(spark, damaged_lines):
    actual = evaluate_column_function(spark, json_text.members, damaged_lines)
    assert 1000 < sum(members is None for members in actual) < 5000
    for line, members in zip(damaged_lines, actual):
        parsed = (
            None
            if members is None
            else {name: json.loads(text) for name, text in members}
        )
        assert parsed == parse_strict_json_object(line), line
        assert all(text in line for _, text in members or [])


def test_members_match_strict_parser_after_deeply_nested_value(spark, damaged_lines):
    lines = [
        line.replace("{", '{"deep":' + EXTREME_VALUES[1] + ",", 1)
        for line in damaged_lines
    ]
    for line, members in zip(
        lines, evaluate_column_function(spark, json_text.members, lines)
    ):
        parsed = (
            None
            if members is None
            else {name: json.loads(text) for name, text in members}
        )
        assert parsed == parse_strict_json_object(line), line


def test_validation_trimming_and_crawler_handle_deep_nesting_and_long_numbers(
    spark, lake
):
    nested_object = '{"n":' * 2_000 + "1" + "}" * 2_000
    extra_fields = [
        *(f'"v{index}":{value}' for index, value in enumerate(EXTREME_VALUES)),
        f'"n":{nested_object}',
    ]
    texts = [f"{make_expense_line()[:-1]},{field}}}" for field in extra_fields]
    lines_df = spark.createDataFrame([(text,) for text in texts], "line string")
    assert values(validate_json_lines(lines_df, EXPENSES), "failed_rules") == [
        ""
    ] * len(texts)
    assert evaluate_column_function(
        spark, pieces_of, ["[" + ",".join(texts) + "]"]
    ) == [texts]

    trimmed_lines = values(
        write_trimmed(lines_df, ["_id", "n.n.absent"], f"{lake.root}/trimmed"), "line"
    )
    suffixes = [
        line.partition('"10.00",')[2] for line in trimmed_lines if "oid" not in line
    ]
    assert sorted(suffixes) == sorted(f"{field}}}" for field in extra_fields)

    write_files(f"{lake.root}/in", {"a.json": "\n".join(texts)})
    inferred_types = dict(
        rows(crawler.crawl(spark, f"{lake.root}/in", lake.pending_table_name(EXPENSES)))
    )
    assert [inferred_types[path] for path in ("total", "v1", "v3", "v4")] == [
        "string",
        "array",
        "array",
        "double",
    ]
    assert [inferred_types[".".join("n" * depth)] for depth in (1, 2_000, 2_001)] == [
        "struct",
        "struct",
        "bigint",
    ]


def test_deeply_nested_line_does_not_affect_leaf_counts_of_other_lines(spark):
    texts = ['{"k":"v","a":[2,[1]]}'] * 100 + [
        '{"k":"v","a":[1,' + EXTREME_VALUES[1] + "]}"
    ]
    lines_df = spark.createDataFrame([(text,) for text in texts], "line string")
    assert rows(count_leaves(lines_df)) == [("a", 101), ("k", 101)]


def test_crawler_has_no_field_count_limit(spark, lake):
    write_files(
        lake.root,
        {
            "a.json": "\n".join(
                json.dumps({f"f{line_no}_{n}": n for n in range(201)})
                for line_no in range(100)
            )
        },
    )
    assert (
        crawler.crawl(spark, lake.root, lake.pending_table_name(EXPENSES)).count()
        == 20_100
    )


def test_leaf_counts_match_recursive_traversal(spark, damaged_lines):
    def get_leaf_paths(fields: dict, prefix: str = "") -> set[str]:
        paths = set()
        for name, value in fields.items():
            if isinstance(value, dict):
                paths |= get_leaf_paths(value, f"{prefix}{name}.")
            elif value is not None:
                paths.add(prefix + name)
        return paths

    lines = [*damaged_lines, '{"n":' * 12 + "1" + "}" * 12]
    expected = Counter(
        path
        for line in lines
        for path in get_leaf_paths(parse_strict_json_object(line) or {})
    )
    assert (
        dict(
            rows(
                count_leaves(
                    spark.createDataFrame([(line,) for line in lines], "line string")
                )
            )
        )
        == expected
    )


def test_long_and_deeply_nested_values_do_not_overflow_the_stack(spark):
    texts = [
        json.dumps('"\n' * 100_000),
        json.dumps([{"a": ["x"]}] * 20_000),
        *EXTREME_VALUES,
    ]
    assert (
        evaluate_column_function(
            spark,
            lambda line: json_text.members(line)["v"],
            [f'{{"v":{text}}}' for text in texts],
        )
        == texts
    )


def test_to_records_preserves_raw_text_on_type_mismatch(spark):
    cases = {
        r'{"total":" 1é\n","taxrecoverable":1e-1}': (" 1é\n", 0.1, []),
        '{"total":1.50,"taxrecoverable":true}': ("1.50", 1.0, []),
        '{"total":[1, {"a" : 2.0}],"taxrecoverable":false}': (
            '[1, {"a" : 2.0}]',
            0.0,
            [],
        ),
        '{"total":"null","taxrecoverable":"1"}': (
            "null",
            None,
            [("taxrecoverable", "1")],
        ),
        '{"total":"1","total":null,"Total":"","other":null}': (
            None,
            None,
            [("Total", "")],
        ),
    }
    lines_df = spark.createDataFrame(list(enumerate(cases)), "place int, line string")
    actual = rows(
        to_records(lines_df, EXPENSES.schema),
        "place",
        "total",
        "taxrecoverable",
        "_other_fields",
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_registered_table_handles_special_file_names_and_mixed_line_endings(
    spark, lake
):
    files = {
        "in/a b+%20é:.json": '{"n":1}\r\n \t\r{"n":2}\n\n{"n":',
        "in/day=1/b.json": '{"s":{"t":"\u2028"}}',
    }
    write_files(
        lake.root, files | {"in/empty.json": "", "in/_sub/.c.json": '{"n":3} junk'}
    )
    table = lake.pending_table_name(EXPENSES)
    register_json_table(
        spark,
        table,
        f"{lake.root}/in",
        StructType.fromDDL("n bigint, s struct<t: string>"),
    )
    view = publish_strict_view(spark, table, lake.root)
    actual = rows(spark.table(view), "object_key", "n", "s.t", "corrupt_line")
    spark.catalog.dropTempView(view)
    assert actual == [
        ("in/_sub/.c.json", None, None, '{"n":3} junk'),
        ("in/a b+%20é:.json", None, None, '{"n":'),
        ("in/a b+%20é:.json", 1, None, None),
        ("in/a b+%20é:.json", 2, None, None),
        ("in/day=1/b.json", None, "\u2028", None),
    ]


@pytest.mark.parametrize("bytes_per_task", [1, 7, 500, 10**6])
def test_each_line_is_read_exactly_once_for_any_split_size(
    spark, tmp_path, monkeypatch, bytes_per_task
):
    monkeypatch.setattr(json_lines, "_OPENING_COST", 1)
    rng = random.Random(bytes_per_task)
    content = "\ufeff" + "".join(
        rng.choices(
            ["\n", "\r", "\r\n", " ", "é", "long line"], k=min(10 * bytes_per_task, 900)
        )
    )
    write_files(tmp_path, {"_a": content})
    store = ObjectStore.at(spark, str(tmp_path))
    file_rows = rows(
        read_listed_lines(list_files(spark, store), store, bytes_per_task),
        "position",
        "line",
    )
    assert file_rows == [
        (m.start(), m[0].decode())
        for m in re.finditer(b"[^\r\n]+", content.encode())
        if m[0].strip()
    ]
    table_rows = rows(
        split_lines(spark.createDataFrame([(content,)], "content string")),
        "position",
        "line",
    )
    assert [line for _, line in table_rows] == [line for _, line in file_rows]


def test_drop_json_paths_preserves_other_fields_verbatim(spark):
    def trim_line(line):
        return json_text.serialize_object(
            drop_json_paths(json_text.members(line), ["id.oid", "id", "a.b.c", "x.y"])
        )

    lines = [
        '{"id":{"oid":1},"ID":1.50,"a":{"b":{"c":1,"d":[1, 2]}}}',
        '{"a":{"b":[{"c":1}]},"x":"y","[\\"]":1}',
    ]
    assert evaluate_column_function(spark, trim_line, lines) == [
        '{"ID":1.50,"a":{"b":{"d":[1, 2]}}}',
        lines[1],
    ]


def test_drop_paths_removes_columns_and_nested_struct_fields(spark):
    schema = "id struct<oid: int>, only struct<gone: int>, a struct<b: struct<c: int, d: int>>, `x.y` int, n int"
    records_df = spark.createDataFrame(
        [((1,), (1,), ((2, 3),), 4, 1), (None, None, None, 5, 2)], schema
    )
    trimmed_df = drop_paths(
        records_df, ["id.oid", "id", "only.gone", "a.b.c", "n.deeper", "absent", "N"]
    )
    assert trimmed_df.columns == ["a", "x.y", "n"]
    assert rows(trimmed_df) == [(None, 5, 2), ({"b": {"d": 3}}, 4, 1)]


def test_crawler_infers_field_types_from_all_values(spark, lake):
    first = {
        "whole": 1,
        "real": 1,
        "huge": 2**63,
        "flag": True,
        "mixed": {"x": 1},
        "none": None,
        "list": [{"a": 1}],
    }
    second = {
        "whole": None,
        "real": 1.0,
        "mixed": 1,
        "text": "1",
        "Text": 1,
        "s": {"t": {"u": {"v": {"w": 1}}}},
    }
    write_files(
        lake.root,
        {"a.json": f"{json.dumps(first)}\nstray\n", "old/b.json": json.dumps(second)},
    )
    table = lake.pending_table_name(EXPENSES)
    assert dict(rows(crawler.crawl(spark, lake.root, table))) == {
        **{
            "whole": "bigint",
            "real": "double",
            "huge": "double",
            "flag": "boolean",
            "list": "array",
        },
        **{
            "mixed": "string",
            "none": "string",
            "text": "string",
            "Text": "bigint",
            "s.t.u.v.w": "bigint",
        },
        **dict.fromkeys(["s", "s.t", "s.t.u", "s.t.u.v"], "struct"),
    }
    assert rows(spark.sql(f"SELECT max(s.t.u.v.w), max(whole) FROM {table}")) == [
        (1, 1)
    ]


def test_sampling_reads_one_file_per_folder_and_recrawl_updates_schema(spark, lake):
    files = {
        "a.json": '{"x":1}\r{"y":null}',
        "b.json": '{"x":"t","z":1}',
        "d/a.json": '{"x":2}',
    }
    write_files(lake.root, files | {"e/a": "", "e/b": '{"w":1}'})
    table = lake.pending_table_name(EXPENSES)
    assert rows(crawler.crawl_sample(spark, lake.root, table)) == [
        ("x", "bigint", 2),
        ("y", "string", 1),
    ]
    assert spark.table(table).columns == ["x", "y"]

    crawler.crawl(spark, lake.root, table)
    assert spark.table(table).dtypes == [
        ("w", "bigint"),
        ("x", "string"),
        ("y", "string"),
        ("z", "bigint"),
    ]
    assert len(spark.catalog.listTables(table.partition(".")[0])) == 1
