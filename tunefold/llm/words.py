"""Word splitting, word counts and caching of expensive per-word computations.

A word is a run of characters other than ASCII whitespace, with ASCII letters lowercased.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.functions.batches import coalesce_batches, list_lengths
from tunefold.llm.corpus import text_or_empty
from tunefold.llm.ragged import blocks, lengths_to_offsets, unpack_bytes

# 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Approximate maximum number of record batches in a full cache.
_CACHE_PARTITIONS = 16

# Bytes of partial counts that a task buffers for map-side aggregation before the shuffle.
_COMBINE_BYTES = 16 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words in order: ``codes`` index into ``distinct``, and ``owners`` into the source texts."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array, keep_case: bool = False) -> EncodedWords:
    """Split texts into dictionary-encoded words. The input must not contain nulls."""
    trimmed = pc.ascii_trim_whitespace(texts if keep_case else pc.ascii_lower(texts))
    nonempty_rows = np.flatnonzero(pc.binary_length(trimmed))
    word_lists = pc.ascii_split_whitespace(trimmed.take(nonempty_rows))
    encoded = word_lists.flatten().dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.repeat(nonempty_rows, list_lengths(word_lists)),
    )


def count_words(documents: DataFrame, *group_columns: str) -> DataFrame:
    """Return the ``count`` of each ``word`` per group. Map-side aggregation avoids skew from frequent words."""
    schema = (
        documents.select(*group_columns)
        .schema.toNullable()
        .add("word", "string")
        .add("count", "long")
    )
    texts = documents.select(*group_columns, text_or_empty())
    partial_counts = texts.mapInArrow(
        lambda batches: _count_partition_words(batches, group_columns), schema
    )
    return partial_counts.groupBy(*group_columns, "word").agg(
        F.sum("count").alias("count")
    )


class WordCache:
    """Memoizes a vectorized function of distinct words, caching up to ``max_bytes`` of results.

    A full cache evicts its newer half, because frequent words tend to appear early. Each word is
    compared only with the newest entry for its hash, so a lookup does not scan the whole cache.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 32 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: list[pa.RecordBatch] = []
        self._hashes = np.zeros(1, np.uint32)
        self._places = np.full(1, -1, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing only the cache misses."""
        hashes = _hashes(words)
        positions = np.empty(len(words), np.int32)
        hash_order = np.argsort(hashes)
        positions[hash_order] = self._places.take(
            np.searchsorted(self._hashes, hashes[hash_order]), mode="clip"
        )
        order = np.argsort(positions)
        starts = lengths_to_offsets([len(batch) for batch in self._known])
        hits, values = [order[:0]], []
        for batch, start, (low, high) in zip(
            self._known, starts, pairwise(np.searchsorted(positions[order], starts))
        ):
            word_indices = order[low:high]
            candidates = batch.take(positions[word_indices] - start)
            is_hit = pc.equal(candidates["word"], words.take(word_indices))
            hits.append(word_indices[is_hit.to_numpy(zero_copy_only=False)])
            values.append(
                candidates["value"].filter(is_hit)
                if is_hit.false_count
                else candidates["value"]
            )
        misses = np.delete(np.arange(len(words)), np.concatenate(hits))
        new_words = words.take(misses)
        values.append(self._compute(new_words))
        if len(new_words):
            self._remember(
                pa.record_batch({"word": new_words, "value": values[-1]}),
                hashes[misses],
            )
        positions[np.concatenate([*hits, misses])] = np.arange(len(words))
        return pa.concat_arrays(values).take(positions)

    def _remember(self, entries: pa.RecordBatch, hashes: np.ndarray) -> None:
        if sum(batch.nbytes for batch in self._known) > self._max_bytes:
            del self._known[len(self._known) // 2 :]
            is_retained = self._places < sum(map(len, self._known))
            self._hashes, self._places = (
                self._hashes[is_retained],
                self._places[is_retained],
            )
        hash_order = np.argsort(hashes)
        insertion_points = np.searchsorted(self._hashes, hashes[hash_order])
        self._hashes = np.insert(self._hashes, insertion_points, hashes[hash_order])
        self._places = np.insert(
            self._places, insertion_points, sum(map(len, self._known)) + hash_order
        )
        if (
            self._known
            and self._known[-1].nbytes < self._max_bytes // _CACHE_PARTITIONS
        ):
            entries = pa.concat_batches([self._known.pop(), entries])
        self._known.append(entries)


def _count_partition_words(
    batches: Iterator[pa.RecordBatch], group_columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial word counts, aggregated over as many blocks as fit in the buffer."""
    block_counts = (
        counts
        for block in blocks(batches, "text")
        for counts in _count_block_words(block, group_columns)
    )
    for counts in coalesce_batches(block_counts, _COMBINE_BYTES):
        sums = (
            pa.table(counts)
            .group_by([*group_columns, "word"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from sums.rename_columns(counts.column_names).to_batches()


def _count_block_words(
    block: pa.RecordBatch, group_columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    words = split_words(block["text"])
    if not group_columns:
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.codes)}
        )
        return
    keys = {
        name: block[name].dictionary_encode().take(words.owners)
        for name in group_columns
    }
    grouped = pa.table(keys | {"code": words.codes}).group_by(
        [*group_columns, "code"], use_threads=False
    )
    for batch in grouped.aggregate([([], "count_all")]).to_batches():
        word_counts = {
            "word": words.distinct.take(batch["code"]),
            "count": batch["count_all"],
        }
        yield pa.record_batch(
            {name: batch[name].dictionary_decode() for name in group_columns}
            | word_counts
        )


def _hashes(words: pa.Array) -> np.ndarray:
    """Compute a 32-bit hash from each word's length and its first, middle and last eight bytes."""
    data, lengths = unpack_bytes(words)
    windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    starts = lengths_to_offsets(lengths)[:-1]
    tail_offsets = np.maximum(lengths - 8, 0)
    hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
    masks = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64).take(
        lengths, mode="clip"
    )
    for offset in (0, tail_offsets // 2, tail_offsets):
        hashes = (
            hashes ^ (hashes >> 29) ^ (windows[starts + offset] & masks)
        ) * _HASH_MULTIPLIER
    return (hashes >> 32).astype(np.uint32)
