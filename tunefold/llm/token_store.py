"""Token ids stored as raw binary shards, with a minimal perfect hash index for lookup by document id.

A store is a folder containing:

* ``shards/NUMBER-ATTEMPT.bin``: raw little-endian token ids. Read in shard number order, the
  shards hold all documents sorted by ascending id.
* ``index/BUCKET-ATTEMPT.mph``: the index of one hash bucket: the level count and word count per
  level (32 bits each), the hash function's words, and then one ``SLOT_DTYPE`` record per key.
* ``documents``: a Parquet table of the same records, used to list the document ids.
* ``manifest.json``: the list of committed files, written last.

Executors write the files. Each task attempt uses a unique file name, and only files from attempts
that Spark reports as successful are referenced, so a failed or retried task cannot corrupt a store.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from itertools import chain, groupby
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.errors import TunefoldError
from tunefold.llm.corpus import text_or_empty
from tunefold.llm.perfect_hash import WORD_DTYPE, build_perfect_hash, lookup_slots
from tunefold.llm.ragged import (
    BLOCK_BYTES,
    blocks,
    lengths_to_offsets,
    pack_bytes,
    slice_by_budget,
)
from tunefold.llm.tokenizing import BroadcastTokenizer
from tunefold.runtime import create_small_df, default_task_count
from tunefold.sources import files
from tunefold.sources.parquet import write_table

# A key's fingerprint is its XXH64 hash, which is collision-free for 64-bit keys, so lookups have no
# false positives. ``offset`` is the number of tokens before a document in its shard.
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<u4")]
)

# Must match the seed of Spark's xxhash64.
_HASH_SEED = 42

_COUNT_DTYPE = np.dtype("<u4")


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    *,
    shard_documents: int = 100_000,
    bucket_keys: int = 1_000_000,
) -> TokenStore:
    """Tokenize each full text, append ``end_id`` and write the ids to a new folder shared by all executors.

    Null texts are treated as empty. Rows with a null ``doc_id`` are dropped, and duplicate keys keep
    the lexicographically smallest text. Empty input produces a valid, empty store.
    """
    spark = documents.sparkSession
    files.require_absent(spark, folder)
    folder, tokenizer = files.to_absolute_path(spark, folder), BroadcastTokenizer(
        spark, tokenizer_file
    )
    id_type = tokenizer.id_type(end_id)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        text_blocks = blocks(batches, "text")
        tokens_written = 0
        if (first_block := next(text_blocks, None)) is None:
            return
        name = f"shards/{task.partitionId():06d}-{task.taskAttemptId()}.bin"
        with _open_output_stream(f"{folder}/{name}") as file:
            for block in chain([first_block], text_blocks):
                ids, lengths = tokenizer.encoder().encode_texts(block["text"], end_id)
                file.write(ids.astype(id_type))
                locations = {
                    "offset": tokens_written + lengths_to_offsets(lengths)[:-1],
                    "n_tokens": lengths,
                }
                yield pa.record_batch(
                    {"doc_id": block["doc_id"], "file": [name] * len(block)} | locations
                )
                tokens_written += len(ids)

    def write_index(entries: pa.Table) -> pa.Table:
        bucket = entries["bucket"][0].as_py()
        keys = entries["fingerprint"].to_numpy()
        level_words, words = build_perfect_hash(keys)
        slots = lookup_slots(keys, level_words, words.take)
        records = np.empty(len(keys), SLOT_DTYPE)
        for field in SLOT_DTYPE.names:
            records[field][slots] = entries[field].to_numpy()
        name = f"index/{bucket:06d}-{TaskContext.get().taskAttemptId()}.mph"
        with _open_output_stream(f"{folder}/{name}") as file:
            for section in (
                np.array([len(level_words)], _COUNT_DTYPE),
                level_words,
                words,
                records,
            ):
                file.write(section.tobytes())
        return pa.table({"bucket": [bucket], "file": [name]})

    texts = documents.select(F.col("doc_id").cast("bigint"), text_or_empty()).filter(
        F.col("doc_id").isNotNull()
    )
    n_rows = texts.count()
    n_shards, n_buckets = (
        max(default_task_count(spark), math.ceil(n_rows / size))
        for size in (shard_documents, bucket_keys)
    )
    deduplicated = (
        texts.repartitionByRange(n_shards, "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    doc_locations = deduplicated.sortWithinPartitions("doc_id").mapInArrow(
        write_shard, "doc_id bigint, file string, offset bigint, n_tokens bigint"
    )
    doc_locations = write_table(doc_locations, f"{folder}/documents")
    shards = sorted(
        doc_locations.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens")).collect()
    )
    shard_ids = create_small_df(
        spark, enumerate(shard.file for shard in shards), "shard int, file string"
    )
    entries = doc_locations.join(F.broadcast(shard_ids), "file").withColumn(
        "fingerprint", F.xxhash64("doc_id")
    )
    entries = entries.select(
        *SLOT_DTYPE.names, F.pmod("fingerprint", F.lit(n_buckets)).alias("bucket")
    )
    index_files = dict(
        entries.groupBy("bucket")
        .applyInArrow(write_index, "bucket bigint, file string")
        .collect()
    )
    manifest = {
        "tokenizer": Path(tokenizer_file).name,
        "id_type": id_type,
        "end_id": end_id,
        "shards": [shard.asDict() for shard in shards],
        "index": [index_files.get(bucket) for bucket in range(n_buckets)],
    }
    files.write_json(spark, f"{folder}/manifest.json", manifest)
    return open_token_store(spark, folder)


def open_token_store(spark: SparkSession, folder: str) -> TokenStore:
    """Open the store in ``folder``, raising ``TunefoldError`` if its manifest is missing."""
    manifest = files.read_json(spark, f"{folder}/manifest.json")
    if manifest is None:
        raise TunefoldError(f"{folder} holds no finished token store")
    return TokenStore(files.to_absolute_path(spark, folder), manifest)


class TokenStore:
    """Reader for a committed store. Only the manifest, with one entry per file, is held in memory."""

    def __init__(self, folder: str, manifest: dict):
        self.folder = folder
        self._id_type = np.dtype(manifest["id_type"])
        self._index_files = manifest["index"]
        self._shard_files = [shard["file"] for shard in manifest["shards"]]
        self._shard_starts = lengths_to_offsets(
            [shard["n_tokens"] for shard in manifest["shards"]]
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or ``None``, using a few small reads regardless of store size."""
        digest = xxhash.xxh64_digest(struct.pack("<q", doc_id), _HASH_SEED)
        fingerprint = int.from_bytes(digest, signed=True)
        _, records = self._locate(
            fingerprint % len(self._index_files), np.array([fingerprint])
        )
        return (
            self._read_ids(records["shard"], records["offset"], records["n_tokens"])
            if len(records)
            else None
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return spark.read.parquet(f"{self.folder}/documents").select("doc_id")

    def read(self, keys: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each row of ``keys`` found in the index.

        ``start`` is the document's global token offset, and ``ids`` holds little-endian 32-bit
        integers. Keys are repartitioned by index bucket and then by shard; token ids are never shuffled.
        """

        def lookup_locations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                buckets = batch["bucket"].to_numpy()
                for bucket in np.unique(buckets):
                    bucket_batch = batch.filter(buckets == bucket)
                    row_indices, records = self._locate(
                        bucket, bucket_batch["fingerprint"].to_numpy()
                    )
                    locations = {
                        field: records[field].astype(np.int64)
                        for field in SLOT_DTYPE.names[1:]
                    }
                    yield pa.record_batch(
                        {"doc_id": bucket_batch["doc_id"].take(row_indices)} | locations
                    )

        def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in slice_by_budget(
                    4 * batch["n_tokens"].to_numpy(), BLOCK_BYTES
                ):
                    doc_ids, shards, offsets, lengths = (
                        column.to_numpy() for column in batch[chunk].columns
                    )
                    ids = pack_bytes(self._read_ids(shards, offsets, lengths), lengths)
                    columns = [
                        doc_ids,
                        self._shard_starts[shards] + offsets,
                        lengths,
                        ids,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )

        n_tasks = default_task_count(keys.sparkSession)
        hashed_keys = (
            keys.select(F.col("doc_id").cast("bigint"))
            .dropna()
            .withColumn("fingerprint", F.xxhash64("doc_id"))
        )
        return (
            hashed_keys.withColumn(
                "bucket", F.pmod("fingerprint", F.lit(len(self._index_files)))
            )
            .repartition(n_tasks, "bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(
                lookup_locations,
                "doc_id bigint, shard bigint, offset bigint, n_tokens bigint",
            )
            .repartitionById(n_tasks, F.col("shard").cast("int"))
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                fetch_tokens, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
            )
        )

    def _locate(
        self, bucket: int, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up fingerprints in one bucket, returning the input indices and records of those found."""
        if self._index_files[bucket] is None:
            return np.empty(0, np.intp), np.empty(0, SLOT_DTYPE)
        with _open(f"{self.folder}/{self._index_files[bucket]}") as file:
            n_levels = np.frombuffer(
                file.read(_COUNT_DTYPE.itemsize), _COUNT_DTYPE
            ).item()
            level_words = np.frombuffer(
                file.read(n_levels * _COUNT_DTYPE.itemsize), _COUNT_DTYPE
            )
            words_offset = file.tell()
            slots = lookup_slots(
                fingerprints,
                level_words,
                lambda indices: _read_records(file, words_offset, WORD_DTYPE, indices),
            )
            row_indices = np.flatnonzero(slots >= 0)
            records = _read_records(
                file,
                words_offset + int(level_words.sum()) * WORD_DTYPE.itemsize,
                SLOT_DTYPE,
                slots[row_indices],
            )
        is_stored = records["fingerprint"] == fingerprints[row_indices]
        return row_indices[is_stored], records[is_stored]

    def _read_ids(
        self, shards: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        itemsize, chunks = self._id_type.itemsize, []
        for shard, locations in groupby(
            zip(shards.tolist(), offsets.tolist(), lengths.tolist()),
            lambda location: location[0],
        ):
            with _open(f"{self.folder}/{self._shard_files[shard]}") as file:
                chunks += [
                    file.read_at(length * itemsize, offset * itemsize)
                    for _, offset, length in locations
                ]
        payload = b"".join(chunks)
        if len(payload) != itemsize * int(lengths.sum()):
            raise OSError(f"a shard of {self.folder} is shorter than its index says")
        return np.frombuffer(payload, self._id_type).astype("<u4")


def _read_records(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Read the records at ``indices`` from an on-disk array, using a single range read that spans them."""
    start, stop = (
        (int(indices.min()), int(indices.max()) + 1) if len(indices) else (0, 0)
    )
    data = file.read_at(
        (stop - start) * dtype.itemsize, base_offset + start * dtype.itemsize
    )
    return np.frombuffer(data, dtype)[indices - start]


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _open(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def _open_output_stream(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None)
