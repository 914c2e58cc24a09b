from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from keepwell.llm import language
from keepwell.llm.language import identify_language, train_language_model
from keepwell.llm.language_model import LanguageParams
from tests.builders import make_df, sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text

FAST_PARAMS = LanguageParams(steps_per_language=60)
RESULT_COLUMNS = ("doc_id", "lang_pred", "score", "rejected")


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 40, lang), lang)
        for seed in range(60)
        for lang in SYLLABLES
    ]
    edge_cases = [
        (None, "nowhere"),
        ("12 34", "numbers"),
        (generate_text(1, 9), None),
        *[rows[0]] * 100,
    ]
    return make_df(spark, "text string, lang string", rows + edge_cases)


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, FAST_PARAMS)


def test_classifies_unseen_texts_without_rejection(model):
    expected = [lang for lang in SYLLABLES for _ in range(100)]
    predictions = model.predict(
        pa.array(
            generate_text(1000 + seed, 12, lang) for seed, lang in enumerate(expected)
        )
    )
    assert model.languages == tuple(sorted(SYLLABLES))
    assert predictions["lang_pred"].tolist() == expected
    assert not predictions["rejected"].any()


def test_scores_are_calibrated_when_labels_are_noisy():
    langs = ["north", "south"]
    true_ids = np.arange(600) % 2
    labels = np.take(langs, true_ids ^ (np.random.default_rng(1).random(600) < 0.2))
    noisy_model = language.fit(
        pa.array(generate_text(seed, 40, langs[i]) for seed, i in enumerate(true_ids)),
        labels,
        FAST_PARAMS,
    )
    scores = noisy_model.predict(
        pa.array(generate_text(1000 + seed, 40, langs[seed % 2]) for seed in range(100))
    )["score"]
    assert scores.mean() == pytest.approx(0.8, abs=0.08)


def test_rejects_unseen_scripts_and_evenly_mixed_languages(model):
    unseen_scripts = [
        "это выдуманный текст на совсем другом языке",
        "これは全く別の言語で書かれた架空の文章です",
    ]
    assert model.predict(pa.array(unseen_scripts))["rejected"].all()
    mixed_texts = [
        f"{generate_text(1, num_words)} {generate_text(2, 400 - num_words, 'south')}"
        for num_words in range(0, 401, 5)
    ]
    rejected = model.predict(pa.array(mixed_texts))["rejected"]
    assert rejected.any() and not rejected[:10].any() and not rejected[-10:].any()


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    text = f"{generate_text(1, 3_000)} {generate_text(2, 30_000, 'east')}"
    single = model.predict(pa.array([text]))
    batched = model.predict(pa.array(["ción", text, "ble"]))
    assert (single["lang_pred"][0], single["score"][0]) == ("east", batched["score"][1])


def test_handles_edge_case_documents(spark, model):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "12 ™ 34"], ["score", "lang_pred"])
    rows = sorted_rows(identify_language(docs, model), *RESULT_COLUMNS)
    assert [row[1:] for row in (*rows[:3], rows[-1])] == [("und", 0, True)] * 4
    assert all(row[1] in SYLLABLES and 0 < row[2] <= 1 for row in rows[3:-1])
    assert rows[4][1:] == rows[5][1:]
    assert identify_language(docs.limit(0), model).collect() == []


def test_training_is_independent_of_partitioning_and_duplicates(labelled, model):
    retrained = train_language_model(labelled.distinct().repartition(5), FAST_PARAMS)
    assert (
        np.array_equal(retrained.embeddings, model.embeddings)
        and retrained.threshold == model.threshold
    )


def test_training_sample_respects_size_limits(labelled, monkeypatch):
    monkeypatch.setattr(
        language, "fit", lambda texts, labels, params: texts.to_pylist()
    )
    assert (
        0
        < len(train_language_model(labelled, replace(FAST_PARAMS, max_examples=30)))
        <= 30
    )
    assert (
        4_000
        < sum(
            map(
                len,
                train_language_model(
                    labelled, replace(FAST_PARAMS, max_characters=5_000)
                ),
            )
        )
        <= 5_000
    )


def test_empty_model_predicts_und_and_rejects_only_texts_without_letters(
    spark, labelled
):
    result = identify_language(
        documents(spark, ["words", "?"]), train_language_model(labelled.limit(0))
    )
    assert sorted_rows(result, *RESULT_COLUMNS) == [
        (0, "und", 0, False),
        (1, "und", 0, True),
    ]
