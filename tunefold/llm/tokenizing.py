"""Subword tokenization from a public tokenizer file, encoding only the distinct words."""

import os
import string
from array import array
from collections.abc import Iterable
from itertools import batched, chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tunefold.errors import TunefoldError
from tunefold.functions.batches import list_lengths, to_list_array
from tunefold.llm.ragged import lengths_to_offsets, pack_bytes, unpack_bytes
from tunefold.llm.words import WordCache, EncodedWords, split_words

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Punctuation that is never part of the preceding word.
_PUNCTUATION = sorted(set(string.punctuation) - set("'-_"))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PROBE_TEXT = "One of the  words,\n\n it's 12 345 - été\t etc., e.g. New York... "


def resolve_vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise TunefoldError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder) / name


class Encoder:
    """Produces the same ids as running the tokenizer on full texts, without adding special tokens.

    There are two fast paths. Texts are split before each space that starts a word and each punctuation
    mark that ends one, and each distinct part is encoded once. Parts that are plain words are passed
    directly to the tokenizer's model. Both are exact for tokenizers that pre-tokenize into words;
    if the ids differ on a probe text, the encoder falls back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)]
        ] = False
        punctuation = [
            char for char in _PUNCTUATION if char not in "".join(added_tokens)
        ]
        self._ends_word = bytes(chr(byte) in punctuation for byte in range(256))
        self._symbols = {
            ord(letter): self._prepared(letter) for letter in _PLAIN_LETTERS
        }
        self._symbols[ord(" ")] = self._prepared(" a")[:-1]
        self._memo = WordCache(self._encode_parts)
        self._takes_short_cuts = True
        probe = pa.array(
            [
                " ".join(
                    [
                        _PROBE_TEXT,
                        _PLAIN_LETTERS,
                        *(f"a{char}b" for char in punctuation),
                        *added_tokens,
                    ]
                )
            ]
        )
        ids, _ = self.encode_texts(probe, end_id=0)
        self._takes_short_cuts = np.array_equal(
            ids[:-1], self._encode_whole(probe).flatten()
        )
        whitespace_probes = pa.array(
            [
                _PROBE_TEXT,
                *(f"{space}a{space}b.{space}{space}c" for space in string.whitespace),
            ]
        )
        words = split_words(whitespace_probes, keep_case=True)
        ids_by_word = self._encode_whole(words.distinct.take(words.codes))
        self._ignores_spacing = ids_by_word.flatten().equals(
            self._encode_whole(whitespace_probes).flatten()
        )

    def encode_texts(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the token count per text."""
        return _append_end_ids(*self._spell(texts), end_id)

    def encode_split(
        self, texts: pa.Array, words: EncodedWords, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode_texts`, for texts already split into case-preserved ``words``.

        If the tokenizer discards whitespace, this avoids splitting the texts a second time.
        """
        if not (self._takes_short_cuts and self._ignores_spacing):
            return self.encode_texts(texts, end_id)
        text_offsets = np.searchsorted(words.owners, np.arange(len(texts) + 1))
        return _append_end_ids(
            *_concat_part_ids(*self._spell(words.distinct), words.codes, text_offsets),
            end_id,
        )

    def _spell(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the texts, returning the concatenated ids and each text's offset into them."""
        if self._takes_short_cuts:
            parts, text_offsets = self._cut(texts)
            id_lists = self._memo(parts.dictionary)
            codes = parts.indices.to_numpy()
        else:
            id_lists = self._encode_whole(texts)
            codes = np.arange(len(texts))
            text_offsets = np.arange(len(texts) + 1)
        return _concat_part_ids(
            id_lists.flatten().to_numpy(),
            lengths_to_offsets(list_lengths(id_lists)),
            codes,
            text_offsets,
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split the texts, returning the dictionary-encoded parts and each text's offset into them."""
        data, lengths = unpack_bytes(texts)
        space_indices = np.flatnonzero(data[:-1] == ord(" "))
        punct_indices = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(self._ends_word), bool)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[lengths_to_offsets(lengths)] = is_boundary[
            space_indices[self._starts_word[data[space_indices + 1]]]
        ] = True
        is_boundary[punct_indices[_IS_LETTER[data[punct_indices - 1]]]] = True
        boundaries = np.flatnonzero(is_boundary)
        parts = pack_bytes(data, np.diff(boundaries)).view(pa.string())
        return parts.dictionary_encode(), np.searchsorted(
            boundaries, lengths_to_offsets(lengths)
        )

    def _prepared(self, text: str) -> str:
        """Normalize and pre-tokenize a text into the form that the tokenizer's model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(word for word, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(parts, f"^ ?[{_PLAIN_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        words = map(
            str.translate,
            parts.filter(is_plain).to_numpy(zero_copy_only=False),
            repeat(self._symbols),
        )
        plain_ids = _to_id_list_array(
            [token.id for token in tokens]
            for tokens in map(self._tokenizer.model.tokenize, words)
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(
            [plain_ids, self._encode_whole(parts.filter(~is_plain))]
        ).take(indices)

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        batches = batched(texts.to_numpy(zero_copy_only=False), 256)
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return _to_id_list_array(
            encoding.ids for encoding in chain.from_iterable(encoded)
        )


class BroadcastTokenizer:
    """A tokenizer file that is read on the driver and broadcast, so executors need no local copy."""

    def __init__(self, spark: SparkSession, path: str | Path):
        definition = Path(path).read_text(encoding="utf-8")
        self.n_ids = Tokenizer.from_str(definition).get_vocab_size()
        self._shared: Broadcast = spark.sparkContext.broadcast(
            {"definition": definition}
        )

    def encoder(self) -> Encoder:
        """Return this worker's encoder, stored in the broadcast value so its cache is reused across tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]

    def id_type(self, end_id: int) -> str:
        """Return the narrowest little-endian dtype (16 or 32 bits) that fits every token id."""
        return "<u2" if max(self.n_ids - 1, end_id) < 1 << 16 else "<u4"


def _concat_part_ids(
    ids: np.ndarray,
    part_offsets: np.ndarray,
    codes: np.ndarray,
    text_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the distinct parts' token ids in ``codes`` order, returning them with each text's token offset."""
    codes = codes.astype(np.intp)
    lengths = np.diff(part_offsets).take(codes)
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(part_offsets.take(codes) - offsets[:-1], lengths)
    indices += np.arange(len(indices))
    return ids.take(indices), offsets[text_offsets]


def _append_end_ids(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, lengths = array("I"), []
    for id_list in id_lists:
        ids.fromlist(id_list)
        lengths.append(len(id_list))
    return to_list_array(np.array(ids, "<u4"), np.array(lengths, np.int64))
