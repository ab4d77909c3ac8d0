import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import EDGE_CASE_ROWS, make_documents_df
from tunefold.errors import OutputExistsError, TunefoldError
from tunefold.llm import perfect_hash
from tunefold.llm.token_store import open_token_store, write_token_store
from tunefold.llm.tokenizing import resolve_vocabulary_file
from tunefold.runtime import create_small_df


def expected_ids_by_key(rows) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_file("word_bpe_49k.json")))
    min_text_by_key = dict(
        sorted(
            ((key, text or "") for key, text in rows if key is not None), reverse=True
        )
    )
    return {
        key: [*tokenizer.encode(min_text_by_key[key], add_special_tokens=False).ids, 1]
        for key in sorted(min_text_by_key)
    }


@pytest.mark.parametrize("n_keys", [0, 1, 33, 100_000])
def test_hash_function_is_minimal_perfect_and_compact(n_keys):
    keys = np.arange(n_keys) * 2**40 - 2**55
    level_words, words = perfect_hash.build_perfect_hash(keys)
    assert np.array_equal(
        np.sort(perfect_hash.lookup_slots(keys, level_words, words.take)),
        np.arange(n_keys),
    )
    assert words.nbytes <= 100 + n_keys * 0.7


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_shards_store_raw_ids_in_key_order_and_lookups_return_only_stored_keys(
    spark, tmp_path, rows
):
    store_dir = tmp_path / "a store"
    expected = expected_ids_by_key(rows)
    write_token_store(
        make_documents_df(spark, rows),
        str(store_dir),
        resolve_vocabulary_file("word_bpe_49k.json"),
        1,
    )
    payload = b"".join(
        path.read_bytes() for path in sorted(store_dir.glob("shards/*.bin"))
    )
    assert np.frombuffer(payload, "<u2").tolist() == sum(expected.values(), [])

    (store_dir / "shards").mkdir(exist_ok=True)
    (store_dir / "shards" / "000000-999999.bin").write_bytes(
        b"left by a task that was lost"
    )
    store = open_token_store(spark, str(store_dir))
    missing_keys = range(100, 600)
    assert {key: store.get(key).tolist() for key in expected} == expected
    assert all(store.get(key) is None for key in missing_keys)
    matched_rows = store.read(
        create_small_df(spark, zip([*expected, *missing_keys, None]), "doc_id bigint")
    ).collect()
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in matched_rows
    } == expected
    assert store.keys(spark).count() == len(expected)


def test_incomplete_store_cannot_be_opened_or_overwritten(spark, tmp_path):
    with pytest.raises(TunefoldError, match="no finished"):
        open_token_store(spark, str(tmp_path))
    with pytest.raises(OutputExistsError):
        write_token_store(
            make_documents_df(spark, []),
            str(tmp_path),
            resolve_vocabulary_file("word_bpe_49k.json"),
            1,
        )
