"""A quality classifier: a byte-level convolutional network trained on labelled documents.

Training uses a bounded sample. Scoring reads every byte of every text and needs no shuffle, since
the weights are only a few kilobytes and are serialized in the task closure.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefold.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    split_into_chunks,
    predict_proba,
    train,
)
from tunefold.llm.corpus import text_or_empty
from tunefold.llm.ragged import (
    blocks,
    lengths_to_offsets,
    lengths_to_row_ids,
    pack_bytes,
    concat_ranges,
    unpack_bytes,
)
from tunefold.model import DEFAULT_SEED
from tunefold.operators.joins import lookup_join


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8192,
    max_chunks: int = 16,
    steps: int = 500,
    seed: int = DEFAULT_SEED,
) -> ByteNetwork:
    """Fit the network to the ``quality`` column (0 or 1) of ``labels``, joined to ``documents`` on ``doc_id``.

    Samples up to ``max_examples`` documents by a hash of their id, and up to ``max_chunks`` evenly
    spaced chunks from each: at most 32 MiB by default. The sample does not depend on partitioning,
    so neither does the network.

    Null, unmatched and conflicting labels are ignored. Duplicate rows count once, and null text is
    treated as empty. With no labels, every text scores 0.5.
    """

    def sample_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            chunks, n_chunks = split_into_chunks(*unpack_bytes(block["text"]))
            n_kept = np.minimum(n_chunks, max_chunks)
            row_ids = lengths_to_row_ids(n_kept)
            indices = (
                (2 * concat_ranges(0, n_kept) + 1)
                * n_chunks[row_ids]
                // (2 * n_kept[row_ids])
            )
            sampled = pack_bytes(
                chunks[lengths_to_offsets(n_chunks)[row_ids] + indices].ravel(),
                n_kept * CHUNK_BYTES,
            )
            yield block.drop_columns("text").append_column("chunks", sampled)

    valid_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    sampled_labels = (
        lookup_join(documents.select("doc_id").distinct(), valid_labels, "doc_id")
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    sample = (
        documents.select("doc_id", text_or_empty())
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("draw", "label", "text")
        .mapInArrow(sample_chunks, "draw bigint, label double, chunks binary")
        .groupBy("draw", "label")
        .agg(F.min("chunks").alias("chunks"))
        .toArrow()
        .sort_by("draw")
    )
    symbols, sizes = unpack_bytes(sample["chunks"].combine_chunks(), "<u2")
    return train(
        symbols.reshape(-1, CHUNK_BYTES),
        sizes // CHUNK_BYTES,
        sample["label"].to_numpy(),
        steps,
        seed,
    )


def quality_score(network: ByteNetwork, column: str = "text") -> Column:
    """Return the probability, from 0 to 1, that each row's text has label 1.

    The score depends only on the text, regardless of its length. Null text is treated as empty.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = blocks([pa.record_batch({"text": texts})], "text")
        scores = [
            predict_proba(network, *split_into_chunks(*unpack_bytes(batch["text"])))
            for batch in batches
        ]
        return pa.chunked_array(scores, pa.float64()).combine_chunks()

    return score(text_or_empty(column))
