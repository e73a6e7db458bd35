"""Drop fields by dotted path and expand undeclared fields into columns."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    exists,
    inline,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import StructType

from lakeweir.functions import json_text
from lakeweir.functions.columns import bind, quoted

OTHER_FIELDS = "_other_fields"


def with_columns_evaluated_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines a column's expression into every downstream filter that references it, but it does not
    push those filters through a generator.
    """
    computed = struct(*[value.alias(name) for name, value in columns.items()])
    passthrough_columns = [quoted(name) for name in rows.columns if name not in columns]
    return rows.select(*passthrough_columns, inline(array(computed)))


def drop_paths(df: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Drop columns and nested struct fields by dotted path.

    Names must match exactly, dropping a parent drops its children, and missing paths are ignored. A struct
    with no remaining fields is also dropped, because Parquet cannot store empty structs.
    """
    return df.select(*_prune_fields(None, df.schema, paths))


def drop_json_paths(fields: Column, paths: Iterable[str]) -> Column:
    """Drop paths from a map of JSON object members, preserving all other values verbatim."""
    names_to_drop, nested_paths = _group_paths_by_root(paths)

    def drop_nested_paths(name: Column, value: Column) -> Column:
        pruned_values = [
            when(
                (name == parent) & json_text.is_object(value),
                json_text.serialize_object(
                    drop_json_paths(json_text.members(value), subpaths)
                ),
            )
            for parent, subpaths in nested_paths.items()
        ]
        return coalesce(*pruned_values, value)

    if names_to_drop:
        fields = map_filter(fields, lambda name, _: ~name.isin(*names_to_drop))
    return transform_values(fields, drop_nested_paths) if nested_paths else fields


def other_field_names() -> Column:
    """Return the distinct lowercased keys of a record's ``_other_fields`` map."""
    return array_distinct(transform(map_keys(OTHER_FIELDS), lambda name: lower(name)))


def expand_other_fields(
    df: DataFrame, names: Iterable[str], reserved: Iterable[str] = ()
) -> DataFrame:
    """Add a string column for each name from :func:`other_field_names`, skipping existing and reserved names.

    A record retains its map if any field did not get a column with exactly the same name, so no value or
    original casing is lost.
    """
    other_fields = col(OTHER_FIELDS)
    excluded_names = ["", *reserved, *[name.lower() for name in df.columns]]
    new_names = sorted(set(names).difference(excluded_names))

    def get_ignore_case(name: Column) -> Column:
        return coalesce(
            other_fields[name],
            map_values(map_filter(other_fields, lambda key, _: lower(key) == name))[0],
        )

    needs_original_map = exists(
        map_keys(other_fields),
        lambda key: (key != lower(key)) | key.isin(excluded_names),
    )
    lowercase_map = bind(
        other_field_names(),
        lambda keys: map_from_arrays(keys, transform(keys, get_ignore_case)),
    )
    maps = when(needs_original_map, array(lowercase_map, other_fields)).otherwise(
        array(other_fields, lit(None))
    )
    existing_columns = [
        other_fields[1].alias(name) if name == OTHER_FIELDS else quoted(name)
        for name in df.columns
    ]
    values_by_name = other_fields[0]
    return with_columns_evaluated_once(df, **{OTHER_FIELDS: maps}).select(
        *existing_columns, *[values_by_name[name].alias(name) for name in new_names]
    )


def get_field_case_sensitive(name: str) -> Column:
    """Return an expanded field's value, or null unless the record's original key matches ``name`` exactly."""
    other_fields = col(OTHER_FIELDS)
    return when(other_fields.isNull(), col(quoted(name))).otherwise(other_fields[name])


def _prune_fields(
    parent: Column | None, schema: StructType, paths: Iterable[str]
) -> list[Column]:
    names_to_drop, nested_paths = _group_paths_by_root(paths)
    retained_columns = []
    for field in schema:
        if field.name in names_to_drop:
            continue
        value = col(quoted(field.name)) if parent is None else parent[field.name]
        if field.name in nested_paths and isinstance(field.dataType, StructType):
            children = _prune_fields(value, field.dataType, nested_paths[field.name])
            if not children:
                continue
            value = when(value.isNotNull(), struct(*children))
        retained_columns.append(value.alias(field.name))
    return retained_columns


def _group_paths_by_root(
    paths: Iterable[str],
) -> tuple[list[str], dict[str, list[str]]]:
    """Split paths into top-level names to drop and nested paths grouped by their remaining root fields."""
    split_paths = [path.partition(".") for path in paths]
    names_to_drop = [root for root, dot, _ in split_paths if not dot]
    nested_paths = defaultdict(list)
    for root, _, subpath in split_paths:
        if root not in names_to_drop:
            nested_paths[root].append(subpath)
    return names_to_drop, nested_paths
