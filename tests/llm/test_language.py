import math
from collections import Counter

import pytest

from shopstrata.llm.language import LanguageModel
from tests.llm.samples import documents, with_conflicting_columns
from tests.support import get_executed_plan, make_df, collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    *2 * [("the weather is thought to be with them", "en")],
    ("das wetter ist heute schön und ruhig", "de"),
    ("le temps est très beau cet été", "fr"),
    ("сегодня хорошая погода", "ru"),
]


def extract_ngrams(text: str) -> list[str]:
    padded_words = [f"<{word}>" for word in text.lower().split()]
    return [
        word[start : start + size]
        for word in padded_words
        for size in range(1, 5)
        for start in range(len(word) - size + 1)
    ]


def plain_prediction(text: str) -> tuple[str, float]:
    vocabulary = {ngram for example, _ in EXAMPLES for ngram in extract_ngrams(example)}
    joint_scores = {}
    for language, num_examples in Counter(lang for _, lang in EXAMPLES).items():
        counts = Counter(
            ngram
            for example, lang in EXAMPLES
            if lang == language
            for ngram in extract_ngrams(example)
        )
        likelihoods = [
            (counts[ngram] + 0.1) / (counts.total() + 0.1 * len(vocabulary))
            for ngram in extract_ngrams(text)
            if ngram in vocabulary
        ]
        joint_scores[language] = num_examples * math.prod(likelihoods)
    return max(joint_scores, key=joint_scores.get), pytest.approx(
        max(joint_scores.values()) / sum(joint_scores.values()), rel=1e-4
    )


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        make_df(
            spark, LABELLED_SCHEMA, [*EXAMPLES, ("unlabelled", None), (None, "xx")]
        ),
        bits=20,
    )


def test_predictions_match_naive_bayes_without_hashing(spark, model):
    texts = ["The thought", "SCHÖN und", "été", "погода", "te", "e", "ist is"]
    predictions = collect_sorted_rows(
        model.predict(documents(spark, list(enumerate(texts))))
    )
    assert [row[2:] for row in predictions] == list(map(plain_prediction, texts))
    assert [row[2] for row in predictions[:4]] == ["en", "de", "fr", "ru"]


def test_classifies_edge_case_rows_on_full_text_without_shuffle(spark, model):
    texts = [
        None,
        "",
        " \n",
        "12 + 3 = 🙂",
        "the " * 2000 + "schön und ruhig " * 20_000,
        "漢",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *2 * [(None, "été")]]),
        "score",
        "lang_pred",
        "lang",
    )
    predictions_df = model.predict(docs_df)
    actual = collect_sorted_rows(predictions_df.select("doc_id", "lang_pred", "score"))
    assert [row[1] for row in actual] == ["fr", "fr", *4 * ["und"], "de", "en"]
    assert [row[2] for row in actual[2:7]] == [0, 0, 0, 0, 1]
    assert predictions_df.columns == docs_df.columns
    assert "Exchange" not in get_executed_plan(predictions_df)
    assert model.predict(documents(spark, [])).count() == 0


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs_df = documents(spark, [(1, "same")])
    tied_model = LanguageModel.fit(
        make_df(spark, LABELLED_SCHEMA, [("same", "b"), ("same", "a")])
    )
    assert collect_sorted_rows(tied_model.predict(docs_df)) == [(1, "same", "a", 0.5)]
    assert collect_sorted_rows(
        LanguageModel.fit(make_df(spark, LABELLED_SCHEMA, [])).predict(docs_df)
    ) == [(1, "same", "und", 0.0)]


def test_fit_rejects_matrix_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages need fewer"):
        LanguageModel.fit(make_df(spark, LABELLED_SCHEMA, EXAMPLES), bits=24)
