"""Detect licence names and notices with a positional inverted index of rare words.

The first pass computes the inverse document frequency (IDF) of each template word, and each template is indexed
by its rarest words and their offsets. In the second pass, each indexed word in a document votes for the
start position of its templates. Only candidate positions with enough votes are verified against the template.

Both passes use row-level Spark expressions. Only the counts of template words are shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    concat_ws,
    explode,
    flatten,
    forall,
    get,
    greatest,
    lit,
    lower,
    pmod,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from lakeweir.functions.columns import bind
from lakeweir.llm.corpus import (
    with_struct_fields,
    array_sum,
    json_literal,
    places,
    text_or_empty,
    split_words,
)
from lakeweir.llm.license_templates import TEMPLATES, LicenseTemplate

_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The only non-ASCII character whose lowercase form is entirely ASCII.
_KELVIN_SIGN = "\N{KELVIN SIGN}"

_INDEXED_WORDS = 8
_MIN_NOTICE_VOTES = 2
_KEY_PHRASE_SLACK = 10

_TEMPLATE_TYPE = "array<struct<label:string,words:array<string>,shares:array<double>,votes:int,keys:array<string>>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``n_words`` and the licence ``matches``, sorted by position, to each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared case-insensitively. Each match has
    the ``template`` index, its ``label``, the zero-based ``start`` word position and a ``score``: the IDF-weighted
    fraction of template words found at their expected offsets. A licence name must match word for word, at any
    position. A notice must reach ``min_score`` and have all its key phrases within ten words of the matched span.
    A text without words has no matches.
    """
    vocabulary = sorted(
        {word for template in templates for word in _tokenize_template(template.text)}
    )
    index = RareWordIndex(templates, compute_idf(docs, vocabulary))
    result = bind(
        _tokenize(),
        lambda words: struct(
            size(words).cast("long").alias("n_words"),
            index.matches(words, min_score).alias("matches"),
        ),
    )
    return with_struct_fields(docs, result, "n_words", "matches")


def compute_idf(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute the smoothed inverse document frequency of each vocabulary word over all documents."""
    # Append an empty-string sentinel to every document to get the total document count in the same pass.
    terms = array_distinct(F.filter(_tokenize(), lambda word: word.isin(*vocabulary)))
    counts = dict(
        docs.select(explode(array_append(terms, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


class RareWordIndex:
    """An inverted index of the templates' rarest words, stored as literals whose size depends only on the templates.

    A vote is encoded as ``start * number of templates + template index``, so sorting groups equal votes together.
    """

    def __init__(self, templates: Sequence[LicenseTemplate], idf: Mapping[str, float]):
        self._size = len(templates)
        postings, template_records = defaultdict(list), []
        for template_index, template in enumerate(templates):
            words = _tokenize_template(template.text)
            weights = [idf[word] for word in words]
            rarest_offsets = sorted(
                range(len(words)), key=weights.__getitem__, reverse=True
            )[:_INDEXED_WORDS]
            for offset in rarest_offsets:
                postings[words[offset]].append(template_index - offset * self._size)
            template_records.append(
                {
                    "label": template.label,
                    "words": words,
                    "shares": [weight / sum(weights) for weight in weights],
                    "votes": min(
                        len(rarest_offsets),
                        _MIN_NOTICE_VOTES if template.key_phrases else _INDEXED_WORDS,
                    ),
                    "keys": [
                        f" {' '.join(_tokenize_template(phrase))} "
                        for phrase in template.key_phrases
                    ],
                }
            )
        self._indexed = sorted(postings)
        self._postings = json_literal(postings, "map<string,array<bigint>>")
        self._templates = json_literal(template_records, _TEMPLATE_TYPE)

    def matches(self, words: Column, min_score: float) -> Column:
        candidates = bind(self._votes(words), self._agreed)
        return array_compact(
            transform(candidates, lambda vote: self._verified(words, vote, min_score))
        )

    def _votes(self, words: Column) -> Column:
        def get_votes_at(pos: Column) -> Column:
            return transform(
                self._postings[words[pos]],
                lambda posting: posting + pos.cast("long") * self._size,
            )

        hit_positions = F.filter(
            places(size(words)), lambda pos: words[pos].isin(*self._indexed)
        )
        return sort_array(flatten(transform(hit_positions, get_votes_at)))

    def _agreed(self, votes: Column) -> Column:
        """Return the distinct votes that reach their template's minimum vote count."""

        def starts_qualifying_run(vote: Column, pos: Column) -> Column:
            last_pos = pos + self._template(vote)["votes"] - 1
            return ~vote.eqNullSafe(get(votes, pos - 1)) & (
                vote == get(votes, last_pos)
            )

        return F.filter(votes, starts_qualifying_run)

    def _verified(self, words: Column, vote: Column, min_score: float) -> Column:
        """Return the match struct for a candidate vote, or null if it fails verification against the text."""
        template = self._template(vote)
        start = ((vote - self._number(vote)) / self._size).cast("int")
        match_mask = transform(
            template["words"],
            lambda word, offset: word.eqNullSafe(get(words, start + offset)),
        )
        missing_weight = array_sum(
            zip_with(
                match_mask,
                template["shares"],
                lambda is_match, weight: when(is_match, 0).otherwise(weight),
            )
        )

        window_start = greatest(start - _KEY_PHRASE_SLACK, lit(0))
        window = F.slice(
            words,
            window_start + 1,
            start - window_start + size(template["words"]) + _KEY_PHRASE_SLACK,
        )
        has_key_phrases = forall(
            template["keys"],
            lambda phrase: concat_ws(" ", lit(""), window, lit("")).contains(phrase),
        )

        def build_match(score: Column) -> Column:
            threshold = when(size(template["keys"]) > 0, min_score).otherwise(1.0)
            match_struct = struct(
                self._number(vote).alias("template"),
                template["label"].alias("label"),
                start.alias("start"),
                score.alias("score"),
            )
            return when((score >= threshold) & has_key_phrases, match_struct)

        return bind(1 - missing_weight, build_match)

    def _number(self, vote: Column) -> Column:
        return pmod(vote, lit(self._size)).cast("int")

    def _template(self, vote: Column) -> Column:
        return self._templates[self._number(vote)]


def _tokenize() -> Column:
    return split_words(
        lower(
            replace(
                text_or_empty(), lit(_KELVIN_SIGN), lit("\N{REPLACEMENT CHARACTER}")
            )
        ),
        _SEPARATOR,
    )


def _tokenize_template(text: str) -> list[str]:
    words = [word for word in re.split(_SEPARATOR, text.lower()) if word]
    if not words:
        raise ValueError(f"The licence wording {text!r} has no words")
    return words
