"""A naive Bayes classifier that estimates a text's domain probabilities using only native Spark expressions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    lower,
    pmod,
    posexplode_outer,
    sqrt,
    when,
    xxhash64,
)

from lakeweir.llm.corpus import (
    sample_per_group,
    select_non_null_texts,
    softmax,
    materialize_stage,
    text_or_empty,
    split_words,
)

# Number of feature hashing buckets. Together with MAX_DOMAINS, this caps the broadcast weights at 32 MB.
NUM_FEATURES = 2**16
MAX_DOMAINS = 64

_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model whose ``weights`` map each ``feature`` to its log-likelihoods (``evidence``) for ``domains``."""

    domains: list[str]
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        domains: list[str],
        examples_per_domain: int = 1000,
    ) -> "DomainClassifier":
        """Train on documents that have a ``domain`` in ``labels``, using at most ``examples_per_domain`` per domain.

        Labels for other domains or missing documents are ignored. A domain is excluded from the classifier
        if none of its examples contain words.
        """
        if len(domains) > MAX_DOMAINS:
            raise ValueError(f"At most {MAX_DOMAINS} domains can be told apart")
        eligible = (
            labels.select("doc_id", "domain")
            .filter(col("domain").isin(domains))
            .join(docs, "doc_id", "semi")
        )
        sampled = materialize_stage(
            sample_per_group(eligible, "domain", examples_per_domain, MAX_DOMAINS)
        )
        examples = select_non_null_texts(docs).join(sampled, "doc_id")
        counts = materialize_stage(
            _extract_features(examples, "domain")
            .dropna()
            .groupBy("feature", "domain")
            .count()
        )

        totals = dict(counts.groupBy("domain").agg(F.sum("count")).collect())
        classes = [domain for domain in domains if domain in totals]
        frequencies = [
            F.sum(when(col("domain") == name, col("count")).otherwise(0)) / totals[name]
            for name in classes
        ]
        # Smooth towards each word's mean relative frequency so that class imbalance does not bias any domain.
        smoothing = _SMOOTHING * sum(frequencies, lit(0.0)) / max(len(classes), 1)
        log_likelihoods = array(
            *[log(frequency + smoothing) for frequency in frequencies]
        ).cast("array<double>")
        return cls(
            classes, counts.groupBy("feature").agg(log_likelihoods.alias("evidence"))
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return the row count (``rows``), total word count (``tokens``) and domain ``posterior`` per ``doc_id``.

        Words are not independent, so log-likelihoods are divided by the square root of the word count. This avoids
        overconfident posteriors for mixed-domain text. Text with no known words gets a uniform posterior.
        """
        features = _extract_features(docs.dropna(subset="doc_id"), "doc_id").join(
            broadcast(self.weights), "feature", "left"
        )
        log_likelihoods = [
            coalesce(F.sum(col("evidence")[i]), lit(0.0))
            for i in range(len(self.domains))
        ]
        row_count = count_if(coalesce("place", lit(0)) == 0)
        temperature = sqrt(greatest(count("evidence"), lit(1)) * row_count)
        scores = array(
            *[log_likelihood / temperature for log_likelihood in log_likelihoods]
        ).cast("array<double>")
        doc_scores = features.groupBy("doc_id").agg(
            row_count.alias("rows"),
            count("feature").alias("tokens"),
            scores.alias("scores"),
        )
        return doc_scores.select(
            "doc_id", "rows", "tokens", softmax(col("scores")).alias("posterior")
        )


def _extract_features(docs: DataFrame, key: str) -> DataFrame:
    """Return one row per word with its position (``place``) and ``feature``, or a null row for text with no words."""
    words = docs.select(
        key,
        posexplode_outer(split_words(lower(text_or_empty()), r"\s+")).alias(
            "place", "word"
        ),
    )
    return words.select(key, "place", _hash_feature(col("word")).alias("feature"))


def _hash_feature(word: Column) -> Column:
    return when(word.isNotNull(), pmod(xxhash64(word), lit(NUM_FEATURES)))
