"""Detect training documents that contain benchmark text, allowing for a few word substitutions.

A spaced seed hashes only the words selected by a fixed mask, so it tolerates substitutions at the ignored
positions. When a document and a benchmark item share a seed, the surrounding context is compared word by word.
The masks are verified to detect every qualifying overlap.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    least,
    lit,
    lower,
    size,
    sort_array,
    when,
    xxhash64,
    zip_with,
)

from lakeweir.functions.columns import bind
from lakeweir.llm.corpus import (
    array_sum,
    join_annotations,
    select_non_null_texts,
    places,
    materialize_stage,
    text_or_empty,
    split_words,
)

# Each seed takes about 250 bytes including its context hashes, so this caps the broadcast at about 60 MB.
MAX_BROADCAST_SEEDS = 250_000


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``words`` aligned words with at most ``substitutions`` mismatches.

    In a mask, 1 marks a hashed word and 0 an ignored word.
    """

    words: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11001111", "11101011")

    def __post_init__(self) -> None:
        if len({len(mask) for mask in self.masks}) != 1:
            raise ValueError("Give one or more masks of equal length")
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.offsets
            for start in range(self.words - self.span + 1)
        ]
        for mismatch_positions in combinations(range(self.words), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"No mask survives substitutions at the places {mismatch_positions}"
                )

    @property
    def span(self) -> int:
        return len(self.masks[0])

    @property
    def margin(self) -> int:
        """The maximum number of words an overlap can extend beyond a seed it contains."""
        return self.words - self.span

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [offset for offset, digit in enumerate(mask) if digit == "1"]
            for mask in self.masks
        ]


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Annotate documents with ``contaminated``, the sorted ``item_ids`` they overlap, and ``n_overlaps``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are alphanumeric tokens, matched case-insensitively.
    Items shorter than an overlap must match exactly and in full. Items shorter than a mask, or without text,
    are indistinguishable from ordinary prose and never match. Items with a null ID still flag a document
    but are omitted from ``item_ids``, and duplicate items are listed once.
    """
    overlaps = find_overlaps(docs, benchmark, rule, max_broadcast_seeds)
    summary = overlaps.groupBy("doc_id").agg(
        lit(True).alias("contaminated"),
        sort_array(collect_set("item_id")).alias("item_ids"),
        count("*").alias("n_overlaps"),
    )
    defaults = {"contaminated": lit(False), "item_ids": array(), "n_overlaps": lit(0)}
    return join_annotations(docs, materialize_stage(summary)).withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Return the distinct overlaps as ``doc_id``, ``item_id``, ``start`` (word offset in the document) and ``length``.

    A benchmark with at most ``max_broadcast_seeds`` seeds is broadcast, so the corpus is scanned once without a
    shuffle. For a larger benchmark, seeds are first shuffled without their context to find candidate positions.
    """
    positions = places(size("words") - rule.span + 1)
    items = benchmark.select("item_id", _tokenize().alias("words"))
    items = items.withColumn("length", least(size("words"), lit(rule.words)))
    item_seeds = materialize_stage(
        _generate_seeds(items, positions, rule)
        .drop("place")
        .withColumnRenamed("around", "theirs")
        .distinct()
    )

    texts = select_non_null_texts(docs)
    seeds = _generate_seeds(
        texts.select("doc_id", _tokenize().alias("words")), positions, rule
    )
    if item_seeds.count() <= max_broadcast_seeds:
        hits = seeds.join(broadcast(item_seeds), "seed")
    else:
        candidates = (
            seeds.join(item_seeds, "seed", "semi")
            .groupBy("doc_id")
            .agg(collect_set("place").alias("places"))
        )
        candidate_docs = texts.join(candidates, "doc_id").select(
            "doc_id", "places", _tokenize().alias("words")
        )
        hits = (
            _generate_seeds(candidate_docs, col("places"), rule)
            .drop("places")
            .join(item_seeds, "seed")
        )

    overlaps = hits.select(
        "doc_id",
        "item_id",
        "length",
        "place",
        explode(_overlap_offsets(rule)).alias("offset"),
    )
    start = col("place") - rule.margin + col("offset")
    return overlaps.select(
        "doc_id", "item_id", start.alias("start"), "length"
    ).distinct()


def _tokenize() -> Column:
    return split_words(lower(text_or_empty()), r"[^\p{L}\p{M}\p{N}]+")


def _generate_seeds(
    texts: DataFrame, positions: Column, rule: OverlapRule
) -> DataFrame:
    """Replace ``words`` with one row per mask and ``place``, holding the ``seed`` and the word hashes ``around`` it."""

    def get_word(offset: int) -> Column:
        return get("words", col("place") + offset)

    seeds = [
        xxhash64(lit(mask_index), *map(get_word, offsets))
        for mask_index, offsets in enumerate(rule.offsets)
    ]
    context = [
        when(word.isNotNull(), xxhash64(word))
        for word in map(get_word, range(-rule.margin, rule.words))
    ]
    with_seeds = texts.withColumn("place", explode(positions)).withColumn(
        "seed", explode(array(*seeds))
    )
    return with_seeds.withColumn("around", array(*context)).drop("words")


def _overlap_offsets(rule: OverlapRule) -> Column:
    """Return the start offsets of the overlaps in a seed hit's context. Overlaps must lie within both texts."""
    length = col("length")
    max_mismatches = when(length < rule.words, 0).otherwise(rule.substitutions)

    def find_offsets(mismatches: Column) -> Column:
        def is_overlap(offset: Column) -> Column:
            return array_sum(F.slice(mismatches, offset + 1, length)) <= max_mismatches

        return F.filter(places(lit(rule.margin + 1)), is_overlap)

    return bind(
        zip_with("around", "theirs", lambda left, right: (left != right).cast("int")),
        find_offsets,
    )
