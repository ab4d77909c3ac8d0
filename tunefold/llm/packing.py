"""Packing documents into as few training sequences as possible.

Only the histogram of piece lengths is collected; :mod:`tunefold.llm.packing_plan` turns it into
slots for each length. Each piece gets a row number among the pieces of its length and is assigned the
matching slot. Numbering uses range partitioning, so a common length does not become a hot key.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.functions.batches import to_list_array
from tunefold.llm.corpus import text_or_empty
from tunefold.llm.packing_plan import Run, plan_runs
from tunefold.llm.ragged import blocks, lengths_to_row_ids, concat_ranges
from tunefold.llm.tokenizing import BroadcastTokenizer
from tunefold.operators.numbering import add_row_numbers
from tunefold.runtime import create_small_df
from tunefold.sources.scratch import stored

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_PLACEMENT_SCHEMA = "size bigint, first bigint, stop bigint, repeats bigint, first_sequence bigint, first_offset bigint"


def split_into_pieces(
    documents: DataFrame,
    tokenizer_file: str | Path,
    capacity: int,
    end_id: int,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the ids if they exceed ``capacity``.

    The first piece holds the remainder and all others are full. Each piece has ``doc_id``, ``piece``
    (zero-based), ``start`` (token offset in the document), ``length``, ``ids_crc32`` (checksum of its ids
    as little-endian 32-bit integers) and, with ``keep_ids``, the ``ids``. Null or empty text yields only
    ``end_id``. Every row is processed, including duplicates and rows with a null id.
    """
    tokenizer = BroadcastTokenizer(documents.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            ids, n_ids = tokenizer.encoder().encode_texts(block["text"], end_id)
            n_pieces = -(-n_ids // capacity)
            row_ids = lengths_to_row_ids(n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            stops = n_ids[row_ids] - (n_pieces[row_ids] - 1 - piece_indices) * capacity
            lengths = np.minimum(stops, capacity)
            pieces = {
                "doc_id": block["doc_id"].take(row_ids),
                "piece": piece_indices.astype(np.int32),
                "start": stops - lengths,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(piece)
                    for piece in np.split(ids, np.cumsum(lengths)[:-1])
                ],
            }
            yield pa.record_batch(
                pieces
                | (
                    {"ids": to_list_array(ids.astype(np.int32), lengths)}
                    if keep_ids
                    else {}
                )
            )

    texts = documents.select(F.col("doc_id").cast("bigint"), text_or_empty())
    return texts.mapInArrow(
        tokenize_and_split,
        f"{_PIECE_SCHEMA}, ids array<int>" if keep_ids else _PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    n_groups: int = 256,
    small_fractions: Sequence[float] = (1 / 3, 1 / 5),
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, without gaps.

    One plan is built for each value in ``small_fractions`` (the fraction of ``capacity`` up to which a
    piece counts as small), and the plan with the fewest sequences is used. Pieces of equal length are
    assigned slots in id order, so the result does not depend on partitioning.
    """
    pieces = stored(pieces)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit sequences of {capacity}"
            )
        histogram[length] = count
    plans = (plan_runs(histogram, n_groups, fraction) for fraction in small_fractions)
    runs = min(plans, key=lambda plan: sum(run.count for run in plan))

    placements = F.broadcast(
        create_small_df(pieces.sparkSession, _places(runs), _PLACEMENT_SCHEMA)
    )
    numbered = add_row_numbers(
        pieces, ["doc_id", "piece", "ids_crc32"], "number", start=0, within=["length"]
    )
    assigned = numbered.join(
        placements, F.expr("length = size AND number >= first AND number < stop")
    )
    return assigned.select(
        *pieces.columns,
        F.expr("first_sequence + (number - first) DIV repeats AS sequence_id"),
        F.expr("first_offset + (number - first) % repeats * length AS offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with their concatenated ``ids`` and ``offsets``."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.flatten(ordered.ids).alias("ids"), ordered.offset.alias("offsets")
    )


def _places(runs: list[Run]) -> Iterator[tuple[int, ...]]:
    """Yield placement rows that map row-number ranges of each piece length to positions in a run."""
    n_assigned, first_sequence = Counter(), 0
    for run in runs:
        offset = 0
        for length, repeats in run.contents:
            yield length, n_assigned[length], n_assigned[
                length
            ] + run.count * repeats, repeats, first_sequence, offset
            n_assigned[length] += run.count * repeats
            offset += length * repeats
        first_sequence += run.count
