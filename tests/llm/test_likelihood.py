import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shopstrata.llm.arrays import GOLDEN_GAMMA, combine_hashes
from shopstrata.llm.likelihood import UNKNOWN_TOKEN, TextModel, tokenise
from shopstrata.llm.maxent import FEATURES, MaxEnt
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    NO_BROADCAST_CONFIG,
    sort_rows,
    collect_sorted_rows,
    track_shuffle_rows,
    settings,
)

SMALL_MODEL_PARAMS = {
    "classes": 6,
    "bits": 12,
    "slot_bits": 10,
    "mixes": 2,
    "tokens_per_learner": 8000,
}


def generate_sentences(seed: int) -> str:
    """Generate synthetic sentences in which the subject determines the object two words later."""
    rng = random.Random(seed)
    subjects = rng.choices(range(6), k=20)
    return " ".join(
        f"Who{subject} did{rng.randrange(6)} what{subject} w{rng.randrange(300)}"
        for subject in subjects
    )


def tokenize(text: str | None) -> list:
    return [*words_of(lower_ascii(text)), None]


TRAINING_DOCS = [
    *((seed, generate_sentences(seed)) for seed in range(400)),
    *enumerate(EDGE_CASE_TEXTS),
    (None, "x x"),
    (0, generate_sentences(0)),
]


@pytest.fixture(scope="module")
def model(spark):
    return TextModel.fit(
        with_conflicting_columns(documents(spark, TRAINING_DOCS), "token", "draw"),
        **SMALL_MODEL_PARAMS,
    )


def test_probabilities_sum_to_one_in_every_context_after_training():
    frequencies = np.array([9, 0, 0, 0, 5, 4, 3, 3, 2, 2, 0, 0, 0, 0, 0, 0], float)
    slots = np.flatnonzero(frequencies)
    maxent = MaxEnt.from_frequencies(frequencies, width=4, bits=8)
    assert maxent.log_gains(slots << 60, np.array([7])) == pytest.approx(0, abs=1e-6)

    maxent.learn(
        np.tile(slots << 60, 3000),
        np.full(1000, 21),
        np.ones(len(maxent.weights), np.float32),
        rate=2,
    )
    for context in ([4, 5], [9, 9]):
        texts = np.ravel([[*context, slot] for slot in slots]) << 60
        probabilities = (
            np.exp(maxent.log_gains(texts, np.full(7, 3))[2::3])
            * frequencies[slots]
            / 28
        )
        assert probabilities.sum() == pytest.approx(1, abs=1e-5)
        assert context != [4, 5] or slots[probabilities.argmax()] == 6


def get_weight_index(feature: int, history: list[int], softmax: int) -> int:
    context_hash = np.array([feature + 1], np.uint64)
    for distance in FEATURES[feature]:
        context_hash = combine_hashes(
            context_hash, np.array([history[-distance] % (1 << 64)], np.uint64)
        )
    return (feature << SMALL_MODEL_PARAMS["bits"]) + int(
        ((context_hash + softmax) * GOLDEN_GAMMA)[0] >> 64 - SMALL_MODEL_PARAMS["bits"]
    )


def test_training_step_matches_reference_gradient_update():
    rng = np.random.default_rng(0)
    maxent = MaxEnt.from_frequencies(
        np.arange(1.0, 17), width=3, bits=SMALL_MODEL_PARAMS["bits"]
    )
    maxent.weights[:] = rng.normal(size=maxent.weights.shape)
    texts, (num_softmaxes, width) = rng.integers(16, size=(20, 15)), maxent.priors.shape

    gradients = np.zeros(maxent.weights.shape)
    expected_squared_grads = np.ones(len(maxent.weights))
    for text in texts.tolist():
        for position, node in enumerate(text):
            history = [1 << 63, 1 << 63, *(slot << 60 for slot in text[:position])]
            while node < len(maxent.cells) - 1:
                softmax, outcome = divmod(int(maxent.cells[node]), width)
                weight_indices = [
                    get_weight_index(feature, history, softmax)
                    for feature in range(len(FEATURES))
                ]
                exp_logits = np.exp(
                    maxent.priors[softmax]
                    + maxent.weights[weight_indices].sum(axis=0, dtype=float)
                )
                error = exp_logits / exp_logits.sum() - np.eye(width)[outcome]
                gradients[weight_indices] += error
                expected_squared_grads[weight_indices] += error @ error
                node = len(maxent.cells) - num_softmaxes + softmax

    expected_weights = maxent.weights - 2 * gradients / expected_squared_grads[:, None]
    squared_grads = np.ones(len(expected_squared_grads), np.float32)
    maxent.learn(texts.ravel() << 60, np.full(20, 15), squared_grads, rate=2)
    assert np.allclose(
        squared_grads, expected_squared_grads, rtol=1e-5
    ) and np.allclose(maxent.weights, expected_weights, atol=1e-5)


def reference_score(
    model: TextModel, counts: dict[int, int], text: str | None
) -> float:
    """Compute the log10 likelihood from the model's definition, one token, softmax and feature at a time."""
    maxent, (num_softmaxes, width) = model.maxent, model.maxent.priors.shape

    def get_slot(token: int) -> int:
        return token % (1 << 64) >> 64 - SMALL_MODEL_PARAMS["slot_bits"]

    log_likelihood, history = 0, [1 << 63, 1 << 63]
    for token in tokenise(pa.array([text], pa.string()))[0].tolist():
        token = token if token in counts else UNKNOWN_TOKEN
        node = get_slot(token)
        log_likelihood += math.log10(
            (counts[token] + 1)
            / sum(
                n + 1
                for other_token, n in counts.items()
                if get_slot(other_token) == node
            )
        )
        while node < len(maxent.cells) - 1:
            softmax, outcome = divmod(int(maxent.cells[node]), width)
            weight_indices = [
                get_weight_index(feature, history, softmax)
                for feature in range(len(FEATURES))
            ]
            exp_logits = np.exp(
                maxent.priors[softmax]
                + maxent.weights[weight_indices].sum(axis=0, dtype=float)
            )
            log_likelihood, node = (
                log_likelihood + math.log10(exp_logits[outcome] / exp_logits.sum()),
                len(maxent.cells) - num_softmaxes + softmax,
            )
        history.append(token)
    return log_likelihood


def test_scores_match_reference(spark, model):
    texts = [generate_sentences(1000), "never seen WHO1 did2 what1", *EDGE_CASE_TEXTS]
    counts = dict(model.counts.collect())
    actual = [
        score
        for _, score in collect_sorted_rows(
            model.score(documents(spark, enumerate(texts))).select("doc_id", "score")
        )
    ]
    assert actual == pytest.approx(
        [reference_score(model, counts | {UNKNOWN_TOKEN: 0}, text) for text in texts],
        rel=1e-5,
    )


def test_baseline_uses_exact_counts(spark, model):
    rows = [
        *TRAINING_DOCS[-12:],
        (0, generate_sentences(0)),
        (500, "never seen WHO1"),
        (501, generate_text(1, 500_000, 400)),
    ]
    counts = Counter(token for _, text in TRAINING_DOCS for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    with settings(spark, NO_BROADCAST_CONFIG):
        scored_df = model.score(
            with_conflicting_columns(documents(spark, rows), "score", "found", "block")
        )
        actual = collect_sorted_rows(
            scored_df.select(
                "doc_id",
                "n_tokens",
                "n_known",
                "train_tokens",
                "base_score",
                "score",
                "found",
            )
        )

    expected = sort_rows(
        (doc_id, len(tokens), sum(token in counts for token in tokens), counts.total())
        + (sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens),)
        for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in rows)
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-11
    )
    assert all(
        -math.inf < score < 0 and passthrough == "found"
        for *_, score, passthrough in actual
    )


def test_unseen_text_scores_above_baseline_and_shuffled_text_below(spark, model):
    words = generate_sentences(1000).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    gains_df = model.score(documents(spark, rows)).selectExpr(
        "doc_id", "score - base_score"
    )
    (_, original_gain), (_, shuffled_gain) = collect_sorted_rows(gains_df)
    assert original_gain > 0.5 * len(words) and shuffled_gain < 0


def test_training_is_independent_of_input_order_and_partitioning(spark, model):
    retrained_model = TextModel.fit(
        documents(spark, TRAINING_DOCS[::-1]).repartition(5), **SMALL_MODEL_PARAMS
    )
    assert np.array_equal(retrained_model.maxent.weights, model.maxent.weights)


def test_rare_words_are_predicted_from_rare_context_words(spark):
    # Synthetic pairs of 3,000 equally frequent words, so only context distinguishes matched from mismatched pairs.
    pairs = [f"ask{i} reply{i}" for i in range(1500)]
    mismatched_pairs = [f"ask{i} reply{(i + 1) % 1500}" for i in range(1500)]
    trained_model = TextModel.fit(documents(spark, enumerate(pairs * 4)), mixes=1)
    scores = collect_sorted_rows(
        trained_model.score(
            documents(spark, enumerate(pairs + mismatched_pairs))
        ).select("doc_id", "score")
    )
    assert all(
        matched > mismatched
        for (_, matched), (_, mismatched) in zip(
            scores[:1500], scores[1500:], strict=True
        )
    )


def test_probabilities_sum_to_one_over_vocabulary_and_unknown_token(model):
    tokens, counts = np.array([*model.counts.collect(), (UNKNOWN_TOKEN, 0)]).T
    texts = np.ravel([[tokens[3], tokens[200], token] for token in tokens])
    gains = model.maxent.log_gains(texts, np.full(len(tokens), 3))[2::3]
    assert np.exp(gains) @ (counts + 1) / (counts + 1).sum() == pytest.approx(
        1, abs=1e-5
    )

    untrained = model.maxent._replace(weights=np.zeros_like(model.maxent.weights))
    assert untrained.log_gains(tokens.copy(), np.array([len(tokens)])) == pytest.approx(
        0, abs=1e-5
    )


def test_scores_are_independent_of_block_size(spark, model):
    docs_df = documents(spark, TRAINING_DOCS)
    assert collect_sorted_rows(
        model.score(docs_df, block_bytes=3000)
    ) == collect_sorted_rows(model.score(docs_df))


def test_count_lookup_shuffles_only_distinct_tokens(spark, model):
    with settings(spark, NO_BROADCAST_CONFIG), track_shuffle_rows(
        spark
    ) as shuffle_row_counts:
        assert (
            model.score(documents(spark, [(1, generate_text(1, 100_000, 500))]))
            .first()
            .n_tokens
            == 100_001
        )
    assert sum(shuffle_row_counts) < 2000


def test_distributed_training_gain_is_comparable_to_single_learner(spark):
    # Synthetic pairs, each seen by only a few of the learners.
    docs_df = documents(spark, enumerate([f"ask{i} reply{i}" for i in range(1000)] * 3))
    models = (
        TextModel.fit(docs_df, bits=13, slot_bits=14, mixes=1, tokens_per_learner=size)
        for size in (9000, 600)
    )
    single_gain, distributed_gain = (
        trained_model.score(docs_df).selectExpr("avg(score - base_score)").first()[0]
        for trained_model in models
    )
    assert distributed_gain > 0.9 * single_gain > 0.5


def test_empty_tables(spark, model):
    assert model.score(documents(spark, [])).count() == 0
    empty_model = TextModel.fit(documents(spark, []), **SMALL_MODEL_PARAMS)
    assert collect_sorted_rows(empty_model.score(documents(spark, [(1, "a b")]))) == [
        pytest.approx((1, 3, 0, 0, 0, 0))
    ]
