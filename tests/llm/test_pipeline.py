"""Tests for the pipeline stages on a corpus with injected defects. The low-quality text and the key are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.rows import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_text,
)
from tunefold.runtime import create_small_df

PASSAGE = random_text(900, 12)
KEY = "AKIA" + "MADEUP00" * 2
CLEAN_ROWS = [(100 + n, random_text(n, 1500 if n == 0 else 80)) for n in range(40)]
LOW_QUALITY_ROWS = [
    (200 + n, random_text(50 + n, 80).upper().replace(" ", "### ")) for n in range(20)
]
DUPLICATE_ROWS = [(300, CLEAN_ROWS[1][1]), (301, CLEAN_ROWS[0][1] + " more")]
LEAK = (400, f"{random_text(98, 40)} {PASSAGE}")
SECRET = (500, f"{random_text(99, 200)} {KEY}")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id < 200))
        for doc_id, _ in CLEAN_ROWS[:30] + LOW_QUALITY_ROWS[:15]
    ]
    make_documents_df(
        spark, [*CLEAN_ROWS, *LOW_QUALITY_ROWS, *DUPLICATE_ROWS, LEAK, SECRET]
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_small_df(spark, [(1, PASSAGE)], "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_removes_defects_keeps_clean_rows_and_resumes_after_failure(
    spark, data_dir, tmp_path, monkeypatch
):
    def failing_stage(*_):
        raise RuntimeError("stopped")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:4], ("packing", failing_stage)]
    )
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    texts_by_id = dict(
        spark.read.parquet(str(next(tmp_path.glob("secret_redaction-*"))))
        .select("doc_id", "text")
        .collect()
    )
    assert texts_by_id == dict(CLEAN_ROWS) | {500: SECRET[1].replace(KEY, "[REDACTED]")}

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in stages[:4]), stages[4]],
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    } == texts_by_id.keys()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_produces_empty_output(spark, data_dir, name, stage):
    result = stage(spark, make_documents_df(spark, []), data_dir)
    assert result.collect() == [] and (
        name == "packing" or result.dtypes == make_documents_df(spark, []).dtypes
    )


def run_stage(stage, spark, data_dir, rows):
    result = stage(spark, make_documents_df(spark, rows), data_dir).collect()
    assert all(list(row[2:]) == CONFLICTING_COLUMNS for row in result)
    return sort_rows(row[:2] for row in result)


def test_quality_filter_scores_rows_by_text_only(spark, data_dir):
    extra_rows = [
        (None, CLEAN_ROWS[5][1]),
        (None, LOW_QUALITY_ROWS[0][1]),
        CLEAN_ROWS[5],
    ]
    filtered_rows = run_stage(
        corpus_pipeline.filter_quality,
        spark,
        data_dir,
        CLEAN_ROWS + LOW_QUALITY_ROWS + EDGE_CASE_ROWS + extra_rows,
    )
    assert [row for row in filtered_rows if row not in EDGE_CASE_ROWS] == sort_rows(
        [*CLEAN_ROWS, extra_rows[0], extra_rows[2]]
    )
    assert ((1, None) in filtered_rows) == ((2, "") in filtered_rows)


def test_deduplication_keeps_one_row_per_group(spark, data_dir):
    deduplicated_rows = run_stage(
        corpus_pipeline.remove_near_duplicates, spark, data_dir, EDGE_CASE_ROWS * 2
    )
    assert deduplicated_rows == sort_rows(
        row for row in EDGE_CASE_ROWS if row[0] not in (2, 3, 6) and row != (None, None)
    )


def test_decontamination_drops_only_contaminated_rows_despite_duplicate_ids(
    spark, data_dir
):
    contaminated_rows = [(7, PASSAGE), (None, PASSAGE.upper()), LEAK, LEAK]
    assert run_stage(
        corpus_pipeline.remove_contaminated,
        spark,
        data_dir,
        EDGE_CASE_ROWS + contaminated_rows,
    ) == sort_rows(EDGE_CASE_ROWS)


def test_redaction_and_packing_preserve_edge_case_rows(spark, data_dir):
    assert run_stage(
        corpus_pipeline.redact_secrets, spark, data_dir, EDGE_CASE_ROWS
    ) == sort_rows(EDGE_CASE_ROWS)
    pieces_df = corpus_pipeline.pack_documents(
        spark, make_documents_df(spark, EDGE_CASE_ROWS), data_dir
    )
    assert pieces_df.filter("piece = 0").count() == len(EDGE_CASE_ROWS)
