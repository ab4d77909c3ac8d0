import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.rows import EDGE_CASE_ROWS, make_documents_df, random_text
from tunefold.llm import byte_network
from tunefold.llm.quality import fit_quality_classifier, quality_score
from tunefold.llm.ragged import unpack_bytes
from tunefold.runtime import create_small_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def corrupted_text(seed: int, n_words: int) -> str:
    """Generate synthetic, deliberately corrupted text."""
    return random_text(seed, n_words).upper().replace(" ", "$$$ ")


def predict_scores(network, texts):
    return byte_network.predict_proba(
        network, *byte_network.split_into_chunks(*unpack_bytes(pa.array(texts)))
    )


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 240, 241, 250])
def test_overlapping_chunks_cover_every_eight_byte_window(size):
    text = bytes(range(size))
    chunks, (n_chunks,) = byte_network.split_into_chunks(
        *unpack_bytes(pa.array([text]))
    )
    unpadded_chunks = [
        bytes(symbol for symbol in chunk.tolist() if symbol < 256) for chunk in chunks
    ]
    assert n_chunks == len(unpadded_chunks) and all(
        chunk in text for chunk in unpadded_chunks
    )
    assert all(
        any(text[start : start + 8] in chunk for chunk in unpadded_chunks)
        for start in range(size + 1)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = byte_network.init_network(0.5, 0)
    network = byte_network.ByteNetwork(
        *(rng.normal(0, 0.3, param.shape) for param in initial_network)
    )
    texts = rng.integers(257, size=(3, 2, 128)).astype("<u2")
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(weights):
        probabilities = byte_network.predict_proba(
            weights, texts.reshape(6, 128), np.full(3, 2)
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in (
        byte_network.compute_gradients(network, texts, labels)._asdict().items()
    ):
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_edge_cases_do_not_affect_training_and_all_rows_are_scored(spark):
    rows = [
        (100 + n, random_text(n, 60) if n % 2 else corrupted_text(n, 60))
        for n in range(40)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in rows]
    edge_case_labels = [(4, 0), (4, 1), (5, None), (None, 1), (999, 0), labels[0]]
    baseline_network, network = (
        fit_quality_classifier(
            make_documents_df(spark, doc_rows),
            create_small_df(spark, label_rows, LABELS_SCHEMA),
            steps=40,
        )
        for doc_rows, label_rows in (
            (rows, labels),
            (EDGE_CASE_ROWS + rows[::-1] + rows[:3], edge_case_labels + labels),
        )
    )
    assert all(map(np.array_equal, baseline_network, network))

    scored_rows = (
        make_documents_df(spark, EDGE_CASE_ROWS)
        .select("text", quality_score(network))
        .collect()
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert [score for _, score in scored_rows] == pytest.approx(
        predict_scores(network, [text or "" for text, _ in scored_rows])
    )
    clean_score, corrupted_score = predict_scores(
        network,
        [random_text(77, 2000), random_text(77, 2000) + corrupted_text(78, 8000)],
    )
    assert clean_score > 0.9 and corrupted_score < 0.3


def test_scores_default_to_one_half_without_labels(spark):
    network = fit_quality_classifier(
        make_documents_df(spark, []), create_small_df(spark, [], LABELS_SCHEMA)
    )
    assert predict_scores(network, ["", "some text"]).tolist() == [0.5, 0.5]
    assert make_documents_df(spark, []).select(quality_score(network)).collect() == []
