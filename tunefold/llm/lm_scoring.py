"""Text scoring with a causal self-attention model and a unigram baseline.

Both are trained on all training documents. The corpus is encoded once into shared storage. Training
then runs one epoch in a few rounds: each task trains its own model replica on its partition of the
round's data, and Spark averages the updates (McDonald, Hall and Mann, 2010).
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.functions.batches import to_list_array
from tunefold.functions.draws import hash_uniform
from tunefold.llm.attention import AttentionNetwork, AttentionShape
from tunefold.llm.corpus import text_or_empty
from tunefold.llm.ragged import blocks, pack_bytes, unpack_bytes
from tunefold.llm.tokenizing import BroadcastTokenizer
from tunefold.llm.words import count_words, split_words
from tunefold.model import DEFAULT_SEED
from tunefold.sources.scratch import stored

# Additive smoothing constant for the baseline's counts.
_SMOOTHING = 0.1

# Counts are broadcast for short words that each make up at least this fraction of the training tokens.
# That caps the broadcast at 2**21 words of up to 32 bytes each. All other words go through a shuffle join.
_COMMON_SHARE, _COMMON_BYTES = 2**-21, 32

# Cumulative fractions of the training documents at which the model replicas are averaged. Early rounds
# are short because replicas of an untrained model diverge fastest.
_ROUND_BOUNDARIES = (0, 1 / 32, 1 / 4, 1)

_MAX_IDS_PER_TRAINER = 200_000_000
_FEWEST_WINDOWS, _MOST_WINDOWS = 32, 1024
_SHARED_RATE, _TOKEN_RATE = 0.1, 0.3


class LanguageModel(NamedTuple):
    """A trained model and the dtype of its packed input ids."""

    network: AttentionNetwork
    weights: np.ndarray
    id_type: str


def score_texts(
    documents: DataFrame,
    tokenizer_file: str | Path,
    shape: AttentionShape = AttentionShape(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false, and score the ``text`` of every row.

    Returns ``doc_id``, ``held_out`` and:

    * ``score``: the model's log10 probability of the text's ``n_subwords`` ids, which encode its
      words followed by an end-of-text token.
    * ``base_score``: the sum of ``log10((c + 0.1) / (N + 0.1 * (V + 1)))`` over its ``n_tokens``
      tokens (its words plus one end-of-text token). ``c`` is the token's count among the ``N``
      (``train_tokens``) training tokens, ``V`` of them distinct. ``n_known`` tokens have ``c > 0``.

    Each input row produces one output row, including duplicates and rows with a null id, and training
    rows are not deduplicated. Null text is treated as empty, so it has only the end-of-text token. Rows
    with a null ``held_out`` are excluded from training. With no training data, all ids are equally likely.
    """
    spark = documents.sparkSession
    tokenizer = BroadcastTokenizer(spark, tokenizer_file)
    training = documents.filter(~F.col("held_out"))
    counts = stored(count_words(training))
    n_end_tokens = training.count()
    n_distinct, n_words = counts.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    train_tokens = n_words + n_end_tokens
    oov_log_prob = math.log10(
        _SMOOTHING / (train_tokens + _SMOOTHING * (n_distinct + (n_end_tokens > 0) + 1))
    )

    is_common = (F.col("count") >= train_tokens * _COMMON_SHARE) & (
        F.octet_length("word") <= _COMMON_BYTES
    )
    common_counts = spark.sparkContext.broadcast(
        counts.filter(is_common).toArrow().combine_chunks()
    )
    encoded = stored(
        _encode(documents, tokenizer, common_counts).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    common_counts.unpersist()
    rare = (
        encoded.select("row", F.explode("rare_words").alias("word"))
        .join(counts.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(1 + F.col("count") / _SMOOTHING)).alias("rare_gain"),
        )
    )

    end_id = tokenizer.n_ids
    model = train_model(
        encoded.filter(~F.col("held_out")),
        end_id,
        tokenizer.id_type(end_id),
        shape,
        seed,
    )
    scored = (
        score_ids(encoded.drop("rare_words"), model)
        .join(rare, "row", "left")
        .fillna(0, ["n_rare", "rare_gain"])
    )
    gain = (
        F.col("common_gain")
        + F.col("rare_gain")
        + math.log10(1 + n_end_tokens / _SMOOTHING)
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_common") + F.col("n_rare") + int(n_end_tokens > 0)).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("n_tokens") * oov_log_prob + gain).alias("base_score"),
        "score",
        "n_subwords",
    )


def train_model(
    texts: DataFrame, end_id: int, id_type: str, shape: AttentionShape, seed: int
) -> LanguageModel:
    """Train on every token in ``texts``. Each row's packed ``ids`` must end with ``end_id``, the highest id.

    Only aggregates with one row per id or weight are collected to the driver.
    """

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "ids"):
            id_counts = np.bincount(unpack_bytes(block["ids"], id_type)[0])
            yield pa.record_batch(
                {"id": np.flatnonzero(id_counts), "count": id_counts[id_counts > 0]}
            )

    min_partitions = 3 * texts.sparkSession.sparkContext.defaultParallelism
    totals = (
        texts.select("ids")
        .mapInArrow(count_ids, "id bigint, count bigint")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), end_id + 1)
    network = AttentionNetwork(counts, end_id, shape)
    model = LanguageModel(network, network.initial_weights(seed), id_type)
    sq_grads = np.zeros(network.n_learned, np.float32)
    sample_key = hash_uniform(seed, "doc_id")
    for start, stop in pairwise(_ROUND_BOUNDARIES):
        n_partitions = max(
            min_partitions,
            math.ceil(counts.sum() * (stop - start) / _MAX_IDS_PER_TRAINER),
        )
        round_texts = (
            texts.filter((sample_key >= start) & (sample_key < stop))
            .select("ids")
            .coalesce(n_partitions)
        )
        _train_round(
            round_texts,
            model,
            sq_grads,
            int(counts.sum() * start) // shape.stride,
            seed,
        )
    return model


def score_ids(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace each row's packed ``ids`` with their log10 probability (``score``) and count (``n_subwords``)."""
    network, id_type = model.network, model.id_type
    weights = texts.sparkSession.sparkContext.broadcast(model.weights)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "ids"):
            ids, lengths = unpack_bytes(block["ids"], id_type)
            windows = network.windows(ids, lengths)
            chunks = (
                windows.take(slice(i, i + _MOST_WINDOWS))
                for i in range(0, len(windows.owners), _MOST_WINDOWS)
            )
            sums = [
                network.log_probabilities(weights.value, chunk).sum(
                    axis=1, dtype=np.float64
                )
                for chunk in chunks
            ]
            scores = np.bincount(windows.owners, np.concatenate(sums)) / math.log(10)
            passthrough_columns = {
                name: block[name] for name in block.column_names if name != "ids"
            }
            yield pa.record_batch(
                passthrough_columns | {"score": scores, "n_subwords": lengths}
            )

    schema = (
        texts.drop("ids")
        .schema.toNullable()
        .add("score", "double")
        .add("n_subwords", "long")
    )
    return texts.mapInArrow(score_batches, schema)


def _encode(
    documents: DataFrame, tokenizer: BroadcastTokenizer, common: Broadcast
) -> DataFrame:
    """Return each text's token ids, its common words' log10 probability gain over unknown words, and its rare words."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = split_words(block["text"], keep_case=True)
            distinct, codes, row_ids = (
                pc.ascii_lower(words.distinct),
                words.codes,
                words.owners,
            )
            counts = (
                common.value["count"]
                .take(pc.index_in(distinct, common.value["word"]))
                .fill_null(0)
                .to_numpy()
            )
            gains = np.log10(1 + counts / _SMOOTHING).take(codes)
            n_words, n_rare = (
                np.bincount(rows, minlength=len(block))
                for rows in (row_ids, row_ids[gains == 0])
            )
            ids, lengths = tokenizer.encoder().encode_split(
                block["text"], words, tokenizer.n_ids
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "held_out": block["held_out"],
                    "n_tokens": n_words + 1,
                    "n_common": n_words - n_rare,
                    "common_gain": np.bincount(row_ids, gains, len(block)).astype(
                        np.float64
                    ),
                    "rare_words": to_list_array(
                        distinct.take(codes[gains == 0]), n_rare
                    ),
                    "ids": pack_bytes(
                        ids.astype(tokenizer.id_type(tokenizer.n_ids)), lengths
                    ),
                }
            )

    return documents.select(
        F.col("doc_id").cast("bigint"), "held_out", text_or_empty()
    ).mapInArrow(
        encode_batches,
        "doc_id bigint, held_out boolean, n_tokens bigint, n_common bigint, common_gain double,"
        " rare_words array<string>, ids binary",
    )


def _train_round(
    texts: DataFrame,
    model: LanguageModel,
    sq_grads: np.ndarray,
    windows_seen: int,
    seed: int,
) -> None:
    """Run Adagrad in each task and apply the tasks' weighted mean update to the weights and ``sq_grads`` in place.

    ``sq_grads`` holds the accumulated squared gradients. The minibatch size starts small and grows
    during training, so a small corpus still gets many steps.
    """
    network, id_type = model.network, model.id_type
    initial_state = texts.sparkSession.sparkContext.broadcast((model.weights, sq_grads))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, sum_sq = (values.copy() for values in initial_state.value)
        rates = np.where(
            np.arange(len(sum_sq)) < network.n_shared, _SHARED_RATE, _TOKEN_RATE
        ).astype(np.float32)
        rng, n_windows = np.random.default_rng(seed), 0
        for block in blocks(batches, "ids"):
            windows = network.windows(*unpack_bytes(block["ids"], id_type))
            pending = rng.permutation(len(windows.owners))
            while len(pending):
                batch_size = min(
                    _FEWEST_WINDOWS + math.isqrt(windows_seen + n_windows),
                    _MOST_WINDOWS,
                )
                minibatch = pending[:batch_size]
                pending = pending[batch_size:]
                gradient = np.zeros_like(sum_sq)
                network.log_probabilities(weights, windows.take(minibatch), gradient)
                sum_sq += gradient**2
                weights[: len(sum_sq)] -= rates * gradient / np.sqrt(sum_sq + 1)
                n_windows += len(minibatch)
        idx = np.flatnonzero(weights != initial_state.value[0])
        delta, sq_delta = (
            new[idx] - old[idx]
            for new, old in zip((weights, sum_sq), initial_state.value)
        )
        yield pa.record_batch(
            [idx, delta, sq_delta, np.full(len(idx), n_windows)],
            ["place", "step", "growth", "n"],
        )

    updates = texts.mapInArrow(
        train_partition, "place bigint, step float, growth float, n bigint"
    )
    means = (
        F.sum(F.col(name) * F.col("n")) / F.sum("n") for name in ("step", "growth")
    )
    idx, delta, sq_delta = (
        column.to_numpy()
        for column in updates.groupBy("place").agg(*means).toArrow().columns
    )
    initial_state.unpersist()
    model.weights[idx] += delta
    sq_grads[idx] += sq_delta
