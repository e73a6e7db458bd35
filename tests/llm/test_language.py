import random

import numpy as np
import pytest

from lakeweir.llm.language import (
    PhraseAutomaton,
    identify_language,
    train_language_model,
    normalize_text,
)
from tests.llm.support import collect_by_id, make_documents

SYLLABLES = {
    "north": ["ka", "ri", "mon", "tu", "ä"],
    "south": ["ka", "ro", "sel", "tu", "ñ"],
    "east": list("日本語の文字"),
}


def random_sentence(rng: random.Random, language: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    examples = [
        (random_sentence(rng, language, 60), language)
        for language in ["north"] * 40 + ["south", "east"] * 8
    ]
    invalid_examples = [(None, "west"), ("123 ...", "west"), ("unlabelled", None)]
    return train_language_model(
        spark.createDataFrame(
            examples * 2 + invalid_examples, "text string, lang string"
        )
    )


@pytest.mark.parametrize("seed", range(5))
def test_each_phrase_is_longest_match_plus_one_byte(seed):
    rng = random.Random(seed)
    sample = bytes(rng.choices(b"abc", k=300))
    text = bytes(rng.choices(b"aabbccd", k=200))
    start, n_phrases = 0, 0
    while start < len(text):
        start += next(
            (
                size
                for size in range(1, 201)
                if text[start : start + size] not in sample
            ),
            len(text),
        )
        n_phrases += 1
    padded = np.frombuffer(text + bytes(9), np.uint8)[:, None]
    assert PhraseAutomaton.of(sample).count_phrases(padded).tolist() == [n_phrases]


def test_normalization_ignores_case_digits_and_punctuation():
    assert normalize_text("ÄRGER!!  x2y\n\x00") == " ärger x y ".encode()


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 50
    docs_df = make_documents(
        spark,
        [random_sentence(rng, language, rng.randint(8, 80)) for language in languages],
    )
    assert collect_by_id(identify_language(docs_df, model), "lang_pred") == dict(
        enumerate(languages)
    )


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(2)
    text = f"{random_sentence(rng, 'north', 100_000)} {random_sentence(rng, 'south', 300_000)}"
    assert collect_by_id(
        identify_language(make_documents(spark, [text]), model), "lang_pred", "score"
    ) == {0: ("south", 1.0)}


def test_texts_without_letters_are_undetermined_and_unknown_languages_score_low(
    spark, model
):
    predictions = collect_by_id(
        identify_language(
            make_documents(spark, [None, "", "12 — 🙂", "совсем другой язык"]), model
        ),
        "lang_pred",
        "score",
    )
    assert [predictions[doc_id] for doc_id in range(3)] == [("und", 0.0)] * 3
    assert predictions[3][0] in SYLLABLES and predictions[3][1] < 0.01
    assert set(model.automata) == set(SYLLABLES)


def test_empty_model_predicts_undetermined(spark):
    empty_model = train_language_model(
        spark.createDataFrame([], "text string, lang string")
    )
    assert collect_by_id(
        identify_language(make_documents(spark, ["kari"]), empty_model), "lang_pred"
    ) == {0: "und"}
