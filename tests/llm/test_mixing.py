from collections import Counter

import numpy as np
import pytest

from droveway.llm import queries
from droveway.llm.domains import fit_domains, predict_domains
from droveway.llm.mixing import fit_mixture, resample
from tests.llm.texts import documents, collect_sorted_by_id, random_text
from tests.support import read_rows

NEWS, CODE = "ab", "yz"


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, domain string")


@pytest.fixture(scope="module")
def docs(spark):
    texts = [
        random_text(seed, 40 + seed % 50, NEWS if seed < 300 else CODE)
        for seed in range(400)
    ]
    texts += [
        f"{random_text(seed, 30, NEWS)} {random_text(seed, 30, CODE)}"
        for seed in range(100)
    ]
    return documents(
        spark,
        texts,
        **dict.fromkeys(["rate", "copies", "row", "domain"], ["own"] * 500),
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    label_rows = [
        (doc_id, "news" if doc_id < 300 else "code") for doc_id in range(200, 400)
    ]
    return fit_domains(
        docs,
        labels(
            spark,
            [*label_rows, label_rows[0], (None, "ghost"), (1, None), (9999, "absent")],
        ),
    )


def collect_membership_and_rates(mixture) -> tuple[np.ndarray, np.ndarray]:
    rows = collect_sorted_by_id(mixture.rates)
    return np.array(
        [np.multiply(row.posteriors, row.n_tokens) for row in rows]
    ), np.array([row.rate for row in rows])


def test_classifies_unlabelled_documents_and_soft_assigns_mixed_ones(docs, model):
    assert model.domains == ["code", "news"]
    news_posteriors = [
        row.posteriors[1] for row in collect_sorted_by_id(predict_domains(docs, model))
    ]
    assert min(news_posteriors[:200]) > 0.99 and max(news_posteriors[300:400]) < 0.01
    assert all(0.05 < posterior < 0.95 for posterior in news_posteriors[400:])


def test_bounded_rates_match_reference_descent_and_non_convergence_is_logged(
    docs, model, caplog
):
    mixture = fit_mixture(
        docs,
        model,
        {"news": 1, "code": 1},
        budget=0.5,
        max_rate=0.8,
        tolerance=0,
        max_steps=9,
    )
    tokens, actual_rates = collect_membership_and_rates(mixture)
    rates = np.full(len(tokens), 0.5)
    posteriors = tokens / tokens.sum(axis=1, keepdims=True)
    for _ in range(9):
        rates = np.clip(
            rates
            - posteriors @ ((rates @ tokens - tokens.sum() / 4) / tokens.sum(axis=0)),
            0,
            0.8,
        )
    assert actual_rates == pytest.approx(rates) and rates.max() == 0.8
    assert not mixture.converged and "still moving after 9 steps" in caplog.text


def test_rates_meet_targets_with_minimal_adjustment(docs, model):
    mixture = fit_mixture(
        docs, model, {"news": 1, "code": 1, "unknown": 7}, tolerance=1e-9
    )
    tokens, rates = collect_membership_and_rates(mixture)
    assert (
        rates @ tokens
        == pytest.approx([tokens.sum() / 2] * 2)
        == mixture.expected_tokens
    )
    posteriors = tokens / tokens.sum(axis=1, keepdims=True)
    adjustments = np.linalg.solve(
        tokens.T @ posteriors, mixture.target_tokens - tokens.sum(axis=0)
    )
    assert rates == pytest.approx(1 + posteriors @ adjustments, abs=1e-6)

    sampled_df = resample(docs, mixture)
    assert sampled_df.columns == docs.columns
    copy_counts = Counter(
        row.doc_id
        for row in sampled_df.filter("rate = 'own' AND row = 'own'").collect()
    )
    assert all(abs(copy_counts[doc_id] - rate) < 1 for doc_id, rate in enumerate(rates))
    assert copy_counts.total() == pytest.approx(rates.sum(), rel=0.08)


def test_infeasible_target_clips_rates_to_bounds(docs, model):
    mixture = fit_mixture(docs, model, {"code": 1}, max_rate=1.5, max_steps=10)
    _, rates = collect_membership_and_rates(mixture)
    assert rates[:300].max() == 0 and rates[300:400].min() == 1.5
    assert mixture.expected_tokens[0] < mixture.target_tokens[0]


def test_handles_edge_case_rows(spark, model):
    docs = documents(
        spark, [None, " ", "ab ab", "ab ab", "yz " * 200_000], [1, 2, 3, 3, None]
    )
    mixture = fit_mixture(docs, model, {})
    rows = collect_sorted_by_id(mixture.rates)
    assert [(row.doc_id, row.n_tokens) for row in rows] == [
        (1, 0),
        (2, 0),
        (3, 4),
        (None, 200_000),
    ]
    assert {row.rate for row in rows} == {1}
    assert rows[0].posteriors == pytest.approx([0.5, 0.5])
    assert resample(docs, mixture).count() == 5


def test_handles_empty_labels_and_empty_documents(spark, docs, model):
    unlabelled_mixture = fit_mixture(
        docs, fit_domains(docs, labels(spark, [])), {"news": 1}
    )
    assert (
        unlabelled_mixture.domains == []
        and resample(docs, unlabelled_mixture).count() == 500
    )
    empty_df = documents(spark, [])
    assert resample(empty_df, fit_mixture(empty_df, model, {"news": 1})).collect() == []


def test_training_mix_matches_domain_weights(spark, large_data_dir):
    rows = queries.mixing_rates(spark, large_data_dir).collect()
    assert len(rows) == len(read_rows(large_data_dir, "documents"))
    token_budget = queries.MIX_BUDGET * sum(row.n_tokens for row in rows)
    shares = {row.domain: row.domain_expected_tokens / token_budget for row in rows}
    assert shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.01)
    assert all(0 <= row.rate <= 1 for row in rows)
