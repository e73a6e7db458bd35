import random
import re

from lakeweir.llm import plans
from lakeweir.llm.license_templates import NOTICES, LicenseTemplate
from lakeweir.llm.licenses import scan_licenses, compute_idf
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_documents

BASE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def detect_labels(spark, texts: list, **settings) -> list[set]:
    matches_by_id = collect_by_id(
        scan_licenses(make_documents(spark, texts), **settings), "matches"
    )
    return [
        {match.label for match in matches_by_id[doc_id]} for doc_id in range(len(texts))
    ]


def brute_force(text: str | None) -> tuple:
    words = tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )
    matches = {
        pos: label
        for pos in range(len(words))
        for phrase, label in BASE_PHRASES.items()
        if words[pos : pos + len(phrase)] == phrase
    }
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        ",".join(sorted({*matches.values()})),
    )


def test_finds_all_base_phrase_occurrences(spark, tmp_path):
    rng = random.Random(8)
    words = [
        "MIT",
        "mit",
        "mİt",
        "Apache",
        "general",
        "PUBLIC",
        "License",
        "license",
        "licenseé",
        "licenses",
        "2",
    ]
    texts = [
        "".join(
            word + rng.choice([" ", " ", "_", "-\n", "", "\xa0"])
            for word in rng.choices(words, k=length)
        )
        for length in list(range(40)) * 10
    ]
    texts += [*EDGE_CASE_TEXTS, "x " * 200_000 + "MIT License " * 5_000]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_id(
        plans.license_scan(spark, str(tmp_path)),
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
    )
    assert actual == {doc_id: brute_force(text) for doc_id, text in enumerate(texts)}


def test_detects_each_notice_in_code_comment(spark):
    texts = [
        f"int main() {{}} /* {notice.text.upper().replace(' ', ' * ')} */"
        for notice in NOTICES
    ]
    assert detect_labels(spark, texts) == [{notice.label} for notice in NOTICES]


def test_notice_matching_tolerates_rewording_but_requires_key_phrases(spark):
    notice = next(template.text for template in NOTICES if template.label == "mit")
    texts = [
        notice.replace("software", "program").replace("person", "party"),
        notice.replace("granted,", "granted by Example Corp,"),
        notice.removeprefix("Permission is hereby"),
        notice.replace("free of charge", "for a fee"),
        "Parking is free of charge and without restriction.",
    ]
    assert detect_labels(spark, texts) == [{"mit"}, {"mit"}, {"mit"}, set(), set()]


def test_custom_templates_replace_defaults(spark):
    templates = [LicenseTemplate("house", "For internal use only")]
    texts = ["FOR INTERNAL USE ONLY", "for external use only", "MIT License"]
    assert detect_labels(spark, texts, templates=templates) == [{"house"}, set(), set()]


def test_idf_uses_document_frequency_not_term_frequency(spark):
    idf = compute_idf(
        make_documents(spark, ["the mit mit mit", "the", "the", None]),
        ["the", "mit", "apache"],
    )
    assert idf["apache"] > idf["mit"] > idf["the"] > 1
