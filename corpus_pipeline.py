"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory containing the
labels and benchmark tables. Every stage except the last preserves its input columns, including any
extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tunefold.llm.corpus import read_corpus_table
from tunefold.llm.credentials import find_secrets, redact
from tunefold.llm.decontamination import drop_contaminated, find_matches
from tunefold.llm.jobs import QUALITY_THRESHOLD, packed_pieces, quality_network
from tunefold.llm.quality import quality_score
from tunefold.llm.simhash import deduplicate_by_group, find_near_duplicate_groups
from tunefold.sources.scratch import run_stage_if_needed, prepare_resumable_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose quality classifier score is below the threshold.

    Rows are scored on text only, with null treated as empty, so exact duplicates get the same result.
    A score equal to the threshold passes. If no document is labeled, all rows are kept.
    """
    return docs.filter(
        quality_score(quality_network(docs, sf_dir)) >= QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id in each near-duplicate group.

    Identical rows are deduplicated too, and all texts that are null or have no words count as
    duplicates of each other. A row with a null id is kept only if every id in its group is null.
    """
    return deduplicate_by_group(
        docs, find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Each row is checked independently, even if its id is null or duplicated. Null and empty texts are kept.
    """
    return drop_contaminated(
        docs, find_matches(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and their linked credential parts with a placeholder.

    All rows are kept, including those with null or duplicate ids. Texts without secrets, including
    null and empty texts, are unchanged.
    """
    return redact(docs, find_secrets(docs))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and assign each piece a position in a training sequence.

    Null or empty text becomes a single EOS token, long text is split, and duplicate rows are each packed.
    """
    return packed_pieces(docs)


STAGES = [
    ("quality_filter", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_redaction", redact_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, each reading the previous stage's Parquet output.

    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    run_dir, docs = prepare_resumable_folder(spark, out_dir, sf_dir), read_corpus_table(
        spark, sf_dir, "documents"
    )
    for name, stage in STAGES:
        path = run_stage_if_needed(
            spark,
            run_dir,
            name,
            lambda path: stage(spark, docs, sf_dir).write.parquet(path),
        )
        docs = spark.read.parquet(path)
    return docs
