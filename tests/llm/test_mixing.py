import random

import numpy as np
import pytest

from lakeweir.llm.domains import DomainClassifier
from lakeweir.llm.mixing import (
    MixtureConfig,
    apply_mixture,
    expected_tokens,
    fit_rates,
    plan_mixture,
)
from tests.llm.support import collect_by_id, make_documents

MEMBERS_SCHEMA = "doc_id long, tokens long, posterior array<double>"
LABELS_SCHEMA = "doc_id long, domain string"


def random_domain_text(rng: random.Random, domain: str, n_words: int) -> str:
    return " ".join(
        f"{rng.choice([domain, 'any'])}{rng.randrange(40)}" for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Generate 1,500 documents skewed towards one domain, with every fifth document labelled."""
    rng = random.Random(10)
    domains = rng.choices(["web", "code", "law"], [8, 1, 1], k=1500)
    docs_df = make_documents(
        spark,
        [random_domain_text(rng, domain, rng.randint(20, 60)) for domain in domains],
    )
    return (
        docs_df,
        spark.createDataFrame(list(enumerate(domains))[::5], LABELS_SCHEMA),
        domains,
    )


def test_hard_membership_rate_is_ratio_of_target_to_available_tokens(spark):
    memberships_df = spark.createDataFrame(
        [
            (0, 60, [1.0, 0.0]),
            (1, 20, [1.0, 0.0]),
            (2, 20, [0.0, 1.0]),
            (3, 0, [0.5, 0.5]),
        ],
        MEMBERS_SCHEMA,
    )
    assert collect_by_id(
        fit_rates(memberships_df, [1, 1], MixtureConfig({})), "rate"
    ) == pytest.approx({0: 0.625, 1: 0.625, 2: 2.5, 3: 0})
    assert collect_by_id(
        fit_rates(memberships_df, [0, 1], MixtureConfig({}, max_rate=3)), "rate"
    ) == pytest.approx({0: 0, 1: 0, 2: 3, 3: 0})


def test_soft_memberships_meet_targets_without_negative_rates(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([1.0, 0.3, 0.2], 400)
    token_counts = rng.integers(1, 500, 400)
    memberships_df = spark.createDataFrame(
        list(zip(range(400), token_counts.tolist(), posteriors.tolist())),
        MEMBERS_SCHEMA,
    ).coalesce(2)
    rates_df = fit_rates(
        memberships_df, [2, 4, 4], MixtureConfig({}, size=0.5, tolerance=1e-3)
    )
    assert np.array(expected_tokens(rates_df, 3)) / token_counts.sum() == pytest.approx(
        [0.1, 0.2, 0.2], abs=0.01
    )
    assert 0 <= min(collect_by_id(rates_df, "rate").values()) < 0.001


def test_classifier_is_accurate_on_unseen_texts_and_uncertain_on_mixed_texts(
    spark, corpus
):
    docs_df, labels_df, domains = corpus
    classifier = DomainClassifier.fit(
        docs_df, labels_df, ["code", "law", "web", "unseen"], examples_per_domain=25
    )
    assert classifier.domains == ["code", "law", "web"]
    posteriors = collect_by_id(classifier.predict(docs_df), "posterior")
    predictions = [
        classifier.domains[np.argmax(posteriors[doc_id])]
        for doc_id in range(len(domains))
    ]
    assert np.mean(np.array(predictions) == domains) > 0.99

    mixed_text = " ".join(
        f"{domain}{i}" for domain in ("code", "law") for i in range(40)
    )
    ambiguous_posteriors = collect_by_id(
        classifier.predict(make_documents(spark, [mixed_text, None])), "posterior"
    )
    assert min(ambiguous_posteriors[0][:2]) > 0.1 > ambiguous_posteriors[0][2]
    assert ambiguous_posteriors[1] == pytest.approx([1 / 3] * 3)


def test_sample_matches_target_token_shares(corpus):
    docs_df, labels_df, domains = corpus
    weights = {"web": 0.2, "code": 0.5, "law": 0.3}
    sample = (
        apply_mixture(plan_mixture(docs_df, labels_df, MixtureConfig(weights)))
        .select("doc_id", "copy", "n_tokens")
        .collect()
    )
    assert len({(row.doc_id, row["copy"]) for row in sample}) == len(sample)
    total_tokens = sum(row.n_tokens for row in sample)
    shares = {
        domain: sum(row.n_tokens for row in sample if domains[row.doc_id] == domain)
        / total_tokens
        for domain in weights
    }
    assert shares == pytest.approx(weights, abs=0.03)


def test_keeps_one_copy_of_each_non_blank_text_without_valid_labels(spark):
    labels_df = spark.createDataFrame(
        [(0, None), (1, "web"), (None, "web"), (9, "web")], LABELS_SCHEMA
    )
    plan_df = plan_mixture(
        make_documents(spark, ["some words", None, " "]),
        labels_df,
        MixtureConfig({"web": 1}),
    )
    assert collect_by_id(plan_df, "n_tokens", "copies") == {
        0: (2, 1),
        1: (0, 0),
        2: (0, 0),
    }
