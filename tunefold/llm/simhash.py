"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

Fingerprints are split into only ``k // 2 + 1`` segments, so any two within Hamming distance ``k``
have a segment that differs in at most one bit. Each segment is indexed once per bit, with that bit
as a wildcard. Similar fingerprints then share a signature, and long segments keep collisions rare.

Identical fingerprints are deduplicated first. Skewed signatures are split into blocks and paired by
an equi-join; tasks verify the candidate pairs and emit only enough edges to preserve connectivity.
"""

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefold.functions.batches import list_lengths
from tunefold.functions.draws import hash_bucket
from tunefold.llm.components import EDGE_SCHEMA, contract_to_stars, connected_components
from tunefold.llm.corpus import document_key, key_by_document, text_or_empty
from tunefold.llm.ragged import (
    lengths_to_offsets,
    lengths_to_row_ids,
    slice_by_budget,
    concat_ranges,
)
from tunefold.operators.joins import lookup_join
from tunefold.sources.scratch import stored

_BITS = 64
_HASH_SEED = 42
_SIGNATURE_COLUMNS = ["wildcard", "rest"]
_SHINGLES_AT_ONCE = 1 << 15
_PAIRS_AT_ONCE = 1 << 18


def simhash_fingerprint(shingle_words: int = 3, column: str = "text") -> Column:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, ASCII-lowercased and joined with a single space. A text with
    fewer than ``shingle_words`` words forms one shingle. Null or blank texts have fingerprint 0.
    """

    def compute_simhash(text: bytes) -> np.ndarray:
        words = text.lower().split()
        size = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
        bit_counts = np.zeros(_BITS, np.int64)
        while len(chunk := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), "<u8")):
            bit_counts += (
                np.unpackbits(chunk.view(np.uint8))
                .reshape(-1, _BITS)
                .sum(axis=0, dtype=np.uint16)
            )
        return 2 * bit_counts > len(words) - size + 1

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = np.array([compute_simhash(text.as_py()) for text in texts], bool)
        return pa.array(np.packbits(bits).view("<i8"))

    return compute_fingerprints(text_or_empty(column).cast("binary"))


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int = 3, block_size: int = 1024
) -> DataFrame:
    """Build edges with the same connected components as all ``fingerprint`` pairs within ``max_distance``."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_to_stars(
            pairs
            for batch in batches
            for pairs in _find_close_pairs(*batch.columns, max_distance)
        )

    signatures = _wildcard_signatures(distinct_fingerprints, max_distance // 2 + 1)
    has_candidates = F.bool_or("is_left") & F.bool_or("is_right") & (F.count("*") > 1)
    n_blocks = F.when(
        has_candidates, F.ceil(F.count("*") / block_size).cast("int")
    ).alias("n_blocks")
    block_counts = stored(
        signatures.groupBy(_SIGNATURE_COLUMNS)
        .agg(n_blocks)
        .filter(F.col("n_blocks").isNotNull())
    )
    side_aggs = (
        F.expr(f"collect_list(fingerprint) FILTER (WHERE is_{side})").alias(side)
        for side in ("left", "right")
    )
    blocks = stored(
        lookup_join(signatures, block_counts, _SIGNATURE_COLUMNS)
        .groupBy(
            *_SIGNATURE_COLUMNS,
            "n_blocks",
            hash_bucket(F.col("n_blocks"), "fingerprint").alias("block"),
        )
        .agg(*side_aggs)
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block")
    block_pairs = blocks.select(*_SIGNATURE_COLUMNS, block_ids, "left").join(
        blocks.drop("left"), [*_SIGNATURE_COLUMNS, "block"]
    )
    return block_pairs.select("left", "right").mapInArrow(
        verify_candidates, EDGE_SCHEMA
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``document`` key, its ``fingerprint`` and its group's canonical document, ``leader``.

    A group is a connected component of documents linked by a Hamming distance of at most
    ``max_distance``. The leader has the smallest id, with nulls last and ties broken by text hash.
    There is one output row per input row. Blank texts are grouped like any others.
    """
    fingerprints = stored(
        documents.select(
            document_key(), simhash_fingerprint(shingle_words).alias("fingerprint")
        )
    )
    first_document = F.min(
        F.struct(F.isnull("document.doc_id").alias("lacks_id"), "document")
    ).alias("first")
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(first_document)
    )
    roots = connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = lookup_join(
        distinct_fingerprints, roots, "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    leaders = stored(
        with_roots.groupBy("root").agg(F.min("first").document.alias("leader"))
    )
    membership = stored(
        lookup_join(with_roots, leaders, "root").select("fingerprint", "leader")
    )
    return lookup_join(fingerprints, membership, "fingerprint").select(
        "document", "fingerprint", "leader"
    )


def deduplicate_by_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep each group's leader row with all its columns. If the leader is duplicated, keep one copy."""
    leaders = (
        groups.filter(F.col("document") == F.col("leader")).groupBy("document").count()
    )
    leaders = stored(leaders)
    keyed_documents = key_by_document(documents)
    deduplicated = lookup_join(
        keyed_documents, leaders.filter(F.col("count") == 1), "document", "left_semi"
    )
    duplicate_leaders = leaders.filter(F.col("count") > 1)
    if not duplicate_leaders.isEmpty():
        deduplicated = deduplicated.union(
            lookup_join(
                keyed_documents, duplicate_leaders, "document", "left_semi"
            ).dropDuplicates(["document"])
        )
    return deduplicated.select("row.*")


def _wildcard_signatures(
    distinct_fingerprints: DataFrame, n_segments: int
) -> DataFrame:
    """Explode each fingerprint into 64 signatures: a ``wildcard`` bit and the ``rest`` of its segment.

    Segments that differ only at the wildcard have a 0 on one side of the join and a 1 on the other.
    Equal segments would match on every wildcard, so only a segment's first bit puts them on both sides.
    """
    boundaries = [_BITS * i // n_segments for i in range(n_segments + 1)]
    wildcards = (
        F.struct(
            F.lit(bit).alias("wildcard"),
            F.lit(np.uint64(2**stop - 2**start - 2**bit).view(np.int64)).alias("mask"),
            F.lit(bit == start).alias("both"),
        )
        for start, stop in pairwise(boundaries)
        for bit in range(start, stop)
    )
    wildcard_value = F.getbit("fingerprint", "wildcard")
    return distinct_fingerprints.select(
        "fingerprint", F.inline(F.array(*wildcards))
    ).select(
        "wildcard",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("rest"),
        "fingerprint",
        (F.col("both") | (wildcard_value == 0)).alias("is_left"),
        (F.col("both") | (wildcard_value == 1)).alias("is_right"),
    )


def _find_close_pairs(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the fingerprint pairs within ``max_distance`` from the cross product of each row's two lists."""
    left_values = left.flatten().to_numpy()
    right_values = right.flatten().to_numpy()
    row_ids = lengths_to_row_ids(list_lengths(left))
    starts = lengths_to_offsets(list_lengths(right))[row_ids]
    n_candidates = list_lengths(right)[row_ids]
    for chunk in slice_by_budget(n_candidates, _PAIRS_AT_ONCE):
        src = np.repeat(left_values[chunk], n_candidates[chunk])
        dst = right_values[concat_ranges(starts[chunk], n_candidates[chunk])]
        is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
        yield src[is_match], dst[is_match]
