import string
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.rows import EDGE_CASE_ROWS, make_documents_df, sort_rows
from tunefold.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tunefold.llm.packing_plan import best_fit_decreasing, plan_runs
from tunefold.llm.tokenizing import Encoder, resolve_vocabulary_file
from tunefold.llm.words import WordCache, split_words

EDGE_CASE_FRAGMENTS = [
    *"  \n\t\x85\xa0\u3000\x1f\u0301'AéΣ7!.,",
    "'s",
    "word",
    " Über",
    "<|endoftext|>",
]


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_file("byte_bpe_50k.json")))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            piece = ids[max(stop - capacity, 0) : stop]
            yield doc_id, piece_index, stop - len(piece), len(piece), zlib.crc32(
                np.array(piece, "<u4")
            )


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the sequence count."""
    sorted_rows = sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset))
    for _, sequence_rows in groupby(sorted_rows, lambda row: row.sequence_id):
        offsets, lengths = zip(*((row.offset, row.length) for row in sequence_rows))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    return len({row.sequence_id for row in packed_rows})


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encode_texts_matches_reference_tokenizer(name):
    tokenizer_json = resolve_vocabulary_file(name).read_text()
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
            | st.text(),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        ids, lengths = encoder.encode_texts(pa.array(["sliced off", *texts])[1:], 1)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected

    assert_matches_reference()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encode_split_matches_reference_tokenizer(name):
    tokenizer_json = resolve_vocabulary_file(name).read_text()
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = st.sampled_from(
        [*EDGE_CASE_FRAGMENTS, *"\r\v\f\0", "'S", "J\u030c", "<|ENDOFTEXT|>"]
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(fragments, max_size=25).map("".join) | st.text(),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        column = pa.array(["sliced off", *texts])[1:]
        ids, lengths = encoder.encode_split(
            column, split_words(column, keep_case=True), 1
        )
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected

    assert_matches_reference()


def test_encode_split_pretokenizes_only_distinct_words(monkeypatch):
    encoder = Encoder(resolve_vocabulary_file("word_bpe_49k.json").read_text())
    seen = []
    original_cut = encoder._cut
    texts = pa.array(["One two.\nOne two."] * 50)
    monkeypatch.setattr(
        encoder,
        "_cut",
        lambda column: seen.extend(column.to_pylist()) or original_cut(column),
    )
    encoder.encode_split(texts, split_words(texts, keep_case=True), 1)
    assert seen == ["One", "two."]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_is_encoded_once_regardless_of_trailing_punctuation(name):
    tokenizer_json = resolve_vocabulary_file(name).read_text()
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    pretokens, _ = encoder._cut(pa.array(["Why?", "Why!", "Why);", "WHY."]))
    assert encoder._takes_short_cuts and pretokens.dictionary.to_pylist() == [
        "Why",
        "?",
        "!",
        ");",
        "WHY",
        ".",
    ]
    suffixes = ["", "s", "'s", " b", "7", "!", "\u0338", "|endoftext|>"]
    texts = [
        word + punct + suffix
        for word in ("it", "IT", "é", "7")
        for punct in string.punctuation
        for suffix in suffixes
    ]
    ids, lengths = encoder.encode_texts(pa.array(texts), 1)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


def test_word_cache_handles_hash_collisions():
    cache = WordCache(lambda words: words)
    colliding_words = ["x" * 10 + letter + "x" * 40 for letter in "abc"]
    for words in (
        colliding_words[:1],
        ["", *colliding_words],
        [],
        [*colliding_words[::-1], "\0", ""],
    ):
        assert cache(pa.array(words, pa.string())).to_pylist() == words


def test_word_cache_evicts_when_full_and_returns_correct_values():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or words.cast(pa.int64()),
        max_bytes=400,
    )
    for start in [*range(1, 200, 5), *range(1, 200, 5)]:
        numbers = [*range(start, start + 8), 0]
        assert cache(pa.array(map(str, numbers))).to_pylist() == numbers
    assert cache_misses.count("0") == 1 and cache_misses.count("150") > 1


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 20) | st.integers(1, 10**10)),
    st.integers(1, 20),
)
def test_plan_assigns_each_piece_once_with_bounded_run_count(counts, n_groups):
    runs = plan_runs(
        np.array([counts.get(length, 0) for length in range(61)]), n_groups, 0.2
    )
    packed_counts = Counter()
    for run in runs:
        assert run.count > 0 and 0 <= run.room == 60 - sum(
            length * repeats for length, repeats in run.contents
        )
        for length, repeats in run.contents:
            packed_counts[length] += run.count * repeats
    assert packed_counts == counts and len(runs) <= n_groups + 3 * 60


def test_plan_is_optimal_where_best_fit_decreasing_is_not():
    histogram = np.bincount([51, 27, 26, 23], [6000, 6000, 6000, 12_000], 101).astype(
        int
    )
    assert sum(run.count for run in best_fit_decreasing([], histogram)) == 11_000
    assert sum(run.count for run in plan_runs(histogram, 10, 0.2)) == 9000


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS + [(10 + n, " a" * (97 + n % 5)) for n in range(30)]]
)
def test_edge_case_rows_are_split_packed_and_assembled(spark, rows):
    pieces_df = split_into_pieces(
        make_documents_df(spark, rows),
        resolve_vocabulary_file("byte_bpe_50k.json"),
        100,
        0,
        keep_ids=True,
    )
    packed_df = pack_pieces(pieces_df, 100)
    packed_rows = packed_df.collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(
        expected_pieces(rows, 100)
    )
    assert validate_and_count_sequences(packed_rows, 100) == len(sequences)
    assert all(
        sequences[row.sequence_id][row.offset : row.offset + row.length] == row.ids
        for row in packed_rows
    )
