"""Apply conditional and unconditional tag writes to objects in bulk."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    when,
)

from lakeweir.functions import tags
from lakeweir.functions.columns import first_matching_label, null_if_empty
from lakeweir.lake import Lake
from lakeweir.operators.graphs import find_reachable_nodes
from lakeweir.operators.joins import lookup_join
from lakeweir.operators.sequences import (
    POSITION,
    Sequences,
    next_non_null,
    forward_fill,
)
from lakeweir.operators.versions import last_per_key
from lakeweir.sources.inputs import REQUEST_ORDER
from lakeweir.storage import materialize

MAX_SHORT_HISTORY_LENGTH = 1000
_TAG_KEY_COLUMNS = ["object_key", "tag_key"]


@dataclass(frozen=True)
class TaggingResult:
    report: DataFrame
    listing: DataFrame


def upsert_tags(listing: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert the latest write for each tag into the listing. Other tags and objects are unchanged."""
    latest_writes = last_per_key(writes, _TAG_KEY_COLUMNS, REQUEST_ORDER, ["new_value"])
    writes_by_object = latest_writes.groupBy("object_key").agg(
        map_from_entries(
            sort_array(collect_list(struct("tag_key", "new_value")))
        ).alias("written")
    )
    merged_tags = when(col("written").isNull(), col("tags")).otherwise(
        tags.put_all("written")
    )
    return (
        listing.join(writes_by_object, "object_key", "left")
        .withColumn("tags", merged_tags)
        .drop("written")
    )


def diff_tags(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each tag in ``after`` as ``added``, ``replaced`` or ``kept`` relative to ``before``."""
    joined = after.join(
        before.select("object_key", col("tags").alias("earlier")), "object_key", "left"
    )
    key, value = col("key"), col("value")
    change = first_matching_label(
        "kept",
        added=~tags.has(key, "earlier"),
        replaced=~value.eqNullSafe(tags.get(key, "earlier")),
    )
    return joined.select("object_key", "earlier", explode(tags.as_map())).select(
        "object_key",
        key.alias("tag_key"),
        value.alias("tag_value"),
        change.alias("change"),
    )


def run_upserts(
    listing: DataFrame, requests: DataFrame, output: Lake, run_id: str
) -> TaggingResult:
    """Apply the unconditional requests and report on every tag. The writes are idempotent."""
    unconditional = requests.filter(null_if_empty("if_value").isNull())
    updated_listing = output.listing().replace(
        upsert_tags(listing, unconditional), f"upserts-{run_id}"
    )
    return TaggingResult(diff_tags(listing, updated_listing), updated_listing)


def run_conditional_writes(
    listing: DataFrame, requests: DataFrame, output: Lake, run_id: str
) -> TaggingResult:
    """Apply all requests in order and report the outcome of each."""
    outcomes = output.operations("TagOutcomes").replace(
        resolve_request_outcomes(listing, requests), run_id
    )
    applied = outcomes.filter(col("outcome") == "applied").withColumnRenamed(
        "value_after", "new_value"
    )
    return TaggingResult(
        outcomes,
        output.listing().replace(upsert_tags(listing, applied), f"tags-{run_id}"),
    )


def resolve_request_outcomes(
    listing: DataFrame,
    requests: DataFrame,
    max_short_history_length: int = MAX_SHORT_HISTORY_LENGTH,
) -> DataFrame:
    """Return each request's ``outcome`` (``applied``, ``skipped`` or ``no_object``) and resulting ``value_after``.

    A request applies if it has no ``if_value`` or the tag's current value matches it (compare-and-set), so each
    outcome depends on all earlier ones. A tag with at most ``max_short_history_length`` requests is resolved
    in a single row. Longer histories use a distributed algorithm that avoids collecting them in one partition.
    """
    deduplicated = requests.distinct()
    long_history_counts = (
        deduplicated.groupBy(*_TAG_KEY_COLUMNS)
        .count()
        .filter(col("count") > max_short_history_length)
    )
    objects = listing.select("object_key", "tags", lit(True).alias("listed"))
    requests = materialize(
        lookup_join(
            lookup_join(deduplicated, long_history_counts, _TAG_KEY_COLUMNS),
            objects,
            ["object_key"],
        ).select(
            *_TAG_KEY_COLUMNS,
            *REQUEST_ORDER,
            "new_value",
            null_if_empty("if_value").alias("if_value"),
            tags.get(col("tag_key")).alias("initial"),
            col("listed").isNotNull().alias("listed"),
            col("count").isNotNull().alias("is_long"),
        )
    )
    matched = requests.filter("listed")
    is_long = col("is_long")
    resolved = _resolve_short_histories(matched.filter(~is_long))
    if not matched.filter(is_long).isEmpty():
        resolved = resolved.unionByName(
            _resolve_long_histories(matched.filter(is_long))
        )
    unmatched = requests.filter(~col("listed")).select(
        *_TAG_KEY_COLUMNS, *REQUEST_ORDER
    )
    outcome = first_matching_label(
        "no_object", applied=col("applied"), skipped=~col("applied")
    )
    return resolved.unionByName(unmatched, allowMissingColumns=True).select(
        *REQUEST_ORDER, *_TAG_KEY_COLUMNS, outcome.alias("outcome"), "value_after"
    )


def _resolve_short_histories(requests: DataFrame) -> DataFrame:
    def is_condition_met(request: Column, current_value: Column) -> Column:
        return request["if_value"].isNull() | request["if_value"].eqNullSafe(
            current_value
        )

    def apply_request(acc: Column, request: Column) -> Column:
        current_value = element_at(acc, -1)
        return concat(
            acc,
            array(
                when(
                    is_condition_met(request, current_value), request["new_value"]
                ).otherwise(current_value)
            ),
        )

    histories = requests.groupBy(*_TAG_KEY_COLUMNS, "initial").agg(
        sort_array(collect_list(struct(*REQUEST_ORDER, "if_value", "new_value"))).alias(
            "history"
        )
    )
    values = col("values")
    outcomes = transform(
        "history",
        lambda request, index: struct(
            *[request[name].alias(name) for name in REQUEST_ORDER],
            is_condition_met(request, values[index]).alias("applied"),
            values[index + 1].alias("value_after"),
        ),
    )
    with_values = histories.withColumn(
        "values", aggregate("history", array("initial"), apply_request)
    )
    return with_values.select(*_TAG_KEY_COLUMNS, inline(outcomes))


def _resolve_long_histories(requests: DataFrame) -> DataFrame:
    """Find the applied requests using graph reachability.

    The initial value and each unconditional write always apply, and start a segment (``stretch``). If a request
    applies, the next to apply is the first later request in its segment that expects the value it wrote. Each
    request therefore has at most one outgoing edge, and the applied ones are those reachable from a segment start.
    """
    initial_values = requests.select(
        *_TAG_KEY_COLUMNS, col("initial").alias("new_value")
    ).distinct()
    writes = requests.select(*_TAG_KEY_COLUMNS, *REQUEST_ORDER, "if_value", "new_value")
    history = Sequences.of(
        writes.unionByName(initial_values, allowMissingColumns=True),
        _TAG_KEY_COLUMNS,
        REQUEST_ORDER,
    )
    is_unconditional = col("if_value").isNull()
    segmented = history.add(
        stretch=forward_fill(when(is_unconditional, col(POSITION)))
    ).rows

    def build_event(value_column: str, is_write: bool) -> Column:
        return struct(col(value_column).alias("value"), lit(is_write).alias("is_write"))

    events = segmented.select(
        "stretch",
        col(POSITION).alias("node"),
        is_unconditional.alias("reached"),
        inline(array(build_event("if_value", False), build_event("new_value", True))),
    ).dropna(subset="value")
    events_by_value = Sequences.of(events, ["stretch", "value"], ["node", "is_write"])
    edges = events_by_value.add(
        target=next_non_null(when(~col("is_write"), col("node")))
    ).rows.filter("is_write")

    applied = find_reachable_nodes(edges).select(
        col("node").alias(POSITION), lit(True).alias("applied")
    )
    flagged_history = history.with_rows(history.rows.join(applied, POSITION, "left"))
    resolved = flagged_history.add(
        value_after=forward_fill(when(col("applied"), col("new_value")))
    ).rows
    return resolved.dropna(subset="request_id").select(
        *_TAG_KEY_COLUMNS,
        *REQUEST_ORDER,
        col("applied").isNotNull().alias("applied"),
        "value_after",
    )
