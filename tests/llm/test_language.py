import pytest

from halfstar.llm.language import fit_language_model
from halfstar.sources.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_physical_plan

# Alphabets for three synthetic test languages.
ALPHABET_BY_LANGUAGE = {"xa": "aeiklmnst", "xb": "aouklrbdg", "xc": "аеиклмнст"}


def make_labelled_docs(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "text STRING, lang STRING")
    )


def predictions(spark, model, texts) -> list[str]:
    predicted = model.predict(with_clashing_columns(documents(spark, enumerate(texts))))
    assert "Exchange" not in get_physical_plan(predicted)
    rows = sorted(predicted.select("doc_id", "lang_pred", "score").collect())
    assert all(
        0 <= score <= 1 and (score == 0) == (lang == "und") for _, lang, score in rows
    )
    return [row.lang_pred for row in rows]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_sentence(i, 100, ALPHABET_BY_LANGUAGE[lang]), lang)
        for lang in ALPHABET_BY_LANGUAGE
        for i in range(20)
    ]
    rows += [("gourd gourd", "xa"), (None, "xb"), ("", "xb"), ("mist " * 500, None)]
    return fit_language_model(make_labelled_docs(spark, rows))


def test_predicts_language_of_unseen_texts(spark, model):
    cases = [(lang, n) for lang in ALPHABET_BY_LANGUAGE for n in (5, 50, 100_000)]
    texts = [
        random_sentence(100 + n, n, ALPHABET_BY_LANGUAGE[lang]).upper()
        for lang, n in cases
    ]
    assert predictions(spark, model, texts) == [lang for lang, _ in cases]


def test_backs_off_to_character_features_only_for_unknown_words(spark, model):
    texts = ["gourd", "gdurob", "smitten", "qqiqq", "qqмqq"]
    assert predictions(spark, model, texts) == ["xa", "xb", "xa", "xa", "xc"]


def test_start_and_end_of_text_are_weighted_equally(spark, model):
    text = (
        random_sentence(1, 20_000, ALPHABET_BY_LANGUAGE["xa"])
        + " "
        + random_sentence(1, 60_000, ALPHABET_BY_LANGUAGE["xc"])
    )
    assert predictions(spark, model, [text]) == ["xc"]


def test_texts_without_letters_are_undetermined_and_unknown_letters_use_prior(
    spark, model
):
    actual = predictions(spark, model, [*EDGE_CASE_TEXTS, "\u0301 😀", "漢字"])
    assert actual[:4] == ["und"] * 4 and set(actual[4:-2]) <= set(ALPHABET_BY_LANGUAGE)
    assert actual[-2:] == ["und", "xb"]


@pytest.mark.parametrize("max_entries", [1, 3_000])
def test_rare_features_are_scored_regardless_of_broadcast_limit(spark, max_entries):
    rows = [
        (random_sentence(i, 100, ALPHABET_BY_LANGUAGE[lang]), lang)
        for lang in ALPHABET_BY_LANGUAGE
        for i in range(20)
    ]
    training_df = make_labelled_docs(
        spark, [*rows, ("gourd both", "xa"), ("both " * 90, "xb")]
    )
    texts = [
        "gourd",
        "gourd",
        "both",
        "gdurob",
        "qqiqq",
        random_sentence(99, 9, ALPHABET_BY_LANGUAGE["xb"]),
    ]
    docs = with_clashing_columns(
        documents(spark, enumerate([*texts, *EDGE_CASE_TEXTS]))
    )
    join_predictions = fit_language_model(training_df, max_entries=max_entries).predict(
        docs
    )
    broadcast_predictions = fit_language_model(training_df).predict(docs)
    assert join_predictions.columns == broadcast_predictions.columns
    actual, expected = (
        df.orderBy("doc_id").collect()
        for df in (join_predictions, broadcast_predictions)
    )
    assert actual[0].lang_pred == "xa"
    assert [row.lang_pred for row in actual] == [row.lang_pred for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in expected]
    )


@pytest.mark.parametrize("max_entries", [3_000, 4_000_000], ids=["joined", "broadcast"])
def test_predictions_match_brute_force(spark, no_broadcast, max_entries):
    training_rows = [
        (random_sentence(i, 60, ALPHABET_BY_LANGUAGE[lang]), lang)
        for lang in ALPHABET_BY_LANGUAGE
        for i in range(9)
    ]
    texts = [
        random_sentence(seed, 1 + seed % 3, "aeiouklmrs") for seed in range(60)
    ] + 2 * EDGE_CASE_TEXTS
    texts += [
        random_sentence(seed, 2, ALPHABET_BY_LANGUAGE["xa"]) for seed in range(40)
    ] + ["qqiqq qqiqq"]
    texts.append(
        random_sentence(1, 40_000, ALPHABET_BY_LANGUAGE["xa"])
        + " "
        + random_sentence(1, 90_000, ALPHABET_BY_LANGUAGE["xb"])
    )
    model = fit_language_model(
        make_labelled_docs(spark, training_rows), max_entries=max_entries
    )
    assert (model.rare is None) == (max_entries > 3_000)
    actual = model.predict(documents(spark, enumerate(texts))).drop("text")
    expected = enumerate(brute_force.predict_languages(training_rows, texts))
    assert_rows_equal(
        actual,
        [(doc_id, *prediction) for doc_id, prediction in expected],
        tolerance=1e-5,
    )


@pytest.mark.parametrize("max_entries", [1, 4_000_000], ids=["joined", "broadcast"])
def test_ties_resolve_to_first_language_and_empty_input_returns_no_rows(
    spark, max_entries
):
    training_df = make_labelled_docs(spark, [("same", "xb"), ("same", "xa")])
    model = fit_language_model(training_df, max_entries=max_entries)
    assert_rows_equal(
        model.predict(documents(spark, [(1, "same")])), [(1, "same", "xa", 0.5)]
    )
    assert model.predict(documents(spark, [])).isEmpty()


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(make_labelled_docs(spark, []))
    assert predictions(spark, model, ["word"]) == ["und"]
    assert predictions(spark, model, []) == []
