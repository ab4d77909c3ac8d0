"""Language identification using unigram models that marginalise over all segmentations.

Each language has its own distribution over a shared, fixed byte-level vocabulary of subword pieces.
The likelihood of a text is summed over all its segmentations using the forward algorithm. Pieces
never cross word boundaries, so the likelihood factorises over words and each distinct word is
scored only once.

The models are trained with expectation maximisation (Kudo, 2018) on the word counts of all labelled
documents. Only one aggregated count per language and piece is collected to the driver.
"""

import base64
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.errors import TunefoldError
from tunefold.functions.batches import coalesce_batches, matrix_to_list_array
from tunefold.llm.corpus import text_or_empty
from tunefold.llm.lattice import SegmentationScorer, Trie, build_trie
from tunefold.llm.ragged import BLOCK_BYTES, blocks
from tunefold.llm.words import WordCache, count_words, split_words
from tunefold.sources.scratch import stored

UNDETERMINED = "und"

# Limits the size of the broadcast model, which takes 4 bytes per piece per language.
_MAX_LANGUAGES = 1024

# Probability mass spread uniformly over the vocabulary so that every text has a nonzero likelihood.
_UNIFORM_SMOOTHING_WEIGHT = 1e-3

# Every block scans the whole word cache, so caching only pays off for frequent words.
_MEMO_WORDS, _BYTES_PER_WORD = 200_000, 16
_MAX_CACHE_BYTES = 32 << 20


class LanguageModels(NamedTuple):
    """Unigram models. ``log_probabilities`` has one row per piece and one column per entry in sorted ``languages``."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    trie: Trie


def read_pieces(path: str | Path) -> list[bytes]:
    """Read the vocabulary from a rank file, where each line is a base64-encoded piece followed by its rank."""
    pieces = (
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
    )
    return [piece for piece in pieces if piece]


def fit_language_models(
    documents: DataFrame, pieces: list[bytes], iterations: int = 3
) -> LanguageModels:
    """Fit one model per language on the ``text`` of rows with a non-null ``lang``, including duplicate rows.

    Any missing single-byte pieces are added to the vocabulary.
    """
    pieces = list(dict.fromkeys([*pieces, *(bytes([value]) for value in range(256))]))
    labelled = documents.select(F.col("lang").cast("string"), "text").filter(
        F.col("lang").isNotNull()
    )
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(_MAX_LANGUAGES + 1)))
    if len(doc_counts) > _MAX_LANGUAGES:
        raise TunefoldError(
            f"lang has over {_MAX_LANGUAGES} values, which cannot all be languages"
        )
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    uniform_log_probs = np.full(
        (len(pieces), len(doc_counts)), -np.log(len(pieces)), np.float32
    )
    models = LanguageModels(
        list(doc_counts), np.log(priors), uniform_log_probs, build_trie(pieces)
    )
    word_counts = stored(count_words(labelled, "lang"))
    for _ in range(iterations):
        piece_counts = _expected_piece_counts(word_counts, models)
        smoothed_probs = (
            1 - _UNIFORM_SMOOTHING_WEIGHT
        ) * piece_counts / piece_counts.sum(axis=0).clip(
            1
        ) + _UNIFORM_SMOOTHING_WEIGHT / len(
            pieces
        )
        models = models._replace(
            log_probabilities=np.log(
                smoothed_probs / smoothed_probs.sum(axis=0), dtype=np.float32
            )
        )
    return models


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Return each row's ``doc_id``, most likely language ``lang_pred`` and its posterior probability ``score``.

    Predictions use the full text and are independent of other rows; ties go to the first language in
    sort order. Texts that are null or have no letters get ``und`` with a score of 0, as do all texts
    if ``models`` has no languages. Each input row produces one output row, including duplicates and
    rows with a null id.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), text_or_empty())
    if not models.languages:
        return texts.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    broadcast_models = documents.sparkSession.sparkContext.broadcast(tuple(models))

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        languages, log_priors, log_probabilities, trie = broadcast_models.value
        scorer = SegmentationScorer(trie, log_probabilities)
        labels = pa.array([*languages, UNDETERMINED])
        cache_bytes = min(
            _MEMO_WORDS * (_BYTES_PER_WORD + log_probabilities[0].nbytes),
            _MAX_CACHE_BYTES,
        )
        cache = WordCache(
            lambda words: matrix_to_list_array(scorer.log_likelihoods(words)),
            cache_bytes,
        )
        for block in blocks(batches, "text"):
            distinct_words, word_indices, doc_indices = split_words(block["text"])
            word_log_likelihoods = (
                cache(distinct_words).flatten().to_numpy().reshape(-1, len(languages))
            )
            doc_log_likelihoods = [
                np.bincount(doc_indices, word_scores.take(word_indices), len(block))
                for word_scores in word_log_likelihoods.T
            ]
            log_joint = log_priors + np.column_stack(doc_log_likelihoods)
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            has_letter = pc.match_substring_regex(block["text"], r"\pL").to_numpy(
                zero_copy_only=False
            )
            predictions = labels.take(
                np.where(has_letter, log_joint.argmax(axis=1), len(languages))
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "lang_pred": predictions,
                    "score": posterior * has_letter,
                }
            )

    return texts.mapInArrow(
        predict_partition, "doc_id bigint, lang_pred string, score double"
    )


def _expected_piece_counts(
    word_counts: DataFrame, models: LanguageModels
) -> np.ndarray:
    """Compute expected piece counts per language (the E-step), weighting segmentations by their probability."""
    broadcast_models = word_counts.sparkSession.sparkContext.broadcast(tuple(models))

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        languages, _, log_probabilities, trie = broadcast_models.value
        scorer = SegmentationScorer(trie, log_probabilities)
        piece_counts = np.zeros(log_probabilities.shape)
        for batch in coalesce_batches(batches, BLOCK_BYTES):
            language_indices = pc.index_in(
                batch["lang"], pa.array(languages)
            ).to_numpy()
            piece_counts += scorer.expected_counts(
                batch["word"], language_indices, batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    totals = (
        word_counts.mapInArrow(compute_partial_counts, "cell bigint, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    broadcast_models.unpersist()
    flat_counts = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), models.log_probabilities.size
    )
    return flat_counts.reshape(models.log_probabilities.shape)
