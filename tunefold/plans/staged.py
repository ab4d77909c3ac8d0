"""Multi-stage jobs that pass data only through materialized tables, so each stage can run independently."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.model import DEFAULT_SEED
from tunefold.operators.ratings import (
    filter_by_min_count,
    add_log_count,
    sum_counts_by_user,
)
from tunefold.plans.evaluation import resumable_metrics
from tunefold.plans.indexing import index_splits
from tunefold.plans.inputs import (
    DEFAULT_MODEL_SPEC,
    EVALUATION_K,
    load_held_out_labels,
    rename_precision_column,
    load_data_and_models,
)
from tunefold.plans.preparation import FILTERED_TABLE, LOG_TABLE
from tunefold.plans.training import VARIANT_MODEL, fit_table, variant_specs
from tunefold.runtime import cached, run_concurrently, union_all
from tunefold.sources import files
from tunefold.sources.dataset import HELD_OUT_SPLITS, Dataset
from tunefold.sources.indexed import IndexFolder, index_output_names
from tunefold.sources.models import ModelStore
from tunefold.sources.parquet import write_table_if_absent
from tunefold.sources.reports import write_report
from tunefold.sources.scratch import prepare_run_once_folder

__all__ = ["train_from_prepared_tables", "evaluate_from_indexed_splits"]


def train_from_prepared_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the indexed, filtered and log-scaled tables, then train the three shortlisted models only on those.

    ``table`` names a stored table of raw plays, such as a subset, to use instead of the training split.
    The output folder can be reused as ``index_dir`` and ``models_dir``. Interrupted runs are resumable.
    """
    dataset = Dataset(spark, data_dir)
    manifest_name = "sources.json"
    outputs = [*index_output_names(["train"]), FILTERED_TABLE, LOG_TABLE, manifest_name]
    folder = prepare_run_once_folder(
        spark, out_dir, data_dir, outputs, table=table, seed=seed
    )
    index = IndexFolder(spark, folder)
    store = ModelStore(spark, folder)
    index_splits(
        {"train": dataset.plays("train", table)}, dataset.dictionary_dir, index
    )
    with cached(sum_counts_by_user(index.read("train"))) as pairs:
        write_table_if_absent(filter_by_min_count(pairs), f"{folder}/{FILTERED_TABLE}")
        write_table_if_absent(add_log_count(pairs), f"{folder}/{LOG_TABLE}")
    filtered_spec, log_spec = variant_specs(
        VARIANT_MODEL.reg, VARIANT_MODEL.alpha, VARIANT_MODEL.rank, seed
    )
    sources = {
        replace(DEFAULT_MODEL_SPEC, seed=seed): (index.indexed_path("train"), "count"),
        filtered_spec: (f"{folder}/{FILTERED_TABLE}", "count"),
        log_spec: (f"{folder}/{LOG_TABLE}", "log_count"),
    }
    fit_model = partial(fit_table, store, index.dictionary_dir())
    factor_dfs = run_concurrently(
        spark, [partial(fit_model, spec, *source) for spec, source in sources.items()]
    )
    files.write_json(
        spark,
        f"{folder}/{manifest_name}",
        {spec.name: source for spec, source in sources.items()},
    )
    return union_all(factor_dfs)


def evaluate_from_indexed_splits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = EVALUATION_K,
    models_dir: str | None = None,
) -> DataFrame:
    """Index both held-out splits once, evaluate every model only on those tables, and write a report per split.

    Later evaluations can reuse the output folder as ``index_dir``. Interrupted runs are resumable.
    """
    dataset, factors = load_data_and_models(spark, data_dir, models_dir)
    report_names = {split: f"{split}_report.txt" for split in HELD_OUT_SPLITS}
    outputs = [*index_output_names(HELD_OUT_SPLITS), *report_names.values()]
    folder = prepare_run_once_folder(
        spark, out_dir, data_dir, outputs, models_dir=models_dir, k=k
    )
    index = IndexFolder(spark, folder)
    index_splits(
        {split: dataset.plays(split) for split in HELD_OUT_SPLITS},
        dataset.dictionary_dir,
        index,
    )

    def evaluate_split(split: str) -> DataFrame:
        metrics = resumable_metrics(
            factors,
            load_held_out_labels(dataset, split, folder),
            k,
            f"{folder}/{split}_results",
        )
        if not files.exists(spark, report_path := f"{folder}/{report_names[split]}"):
            write_report(metrics, k, report_path)
        tables = {
            "indexed_rows": index.read(split),
            "set_aside_rows": index.read_set_aside(split),
        }
        row_count_columns = (
            F.lit(df.count()).cast("bigint").alias(name) for name, df in tables.items()
        )
        return metrics.select(
            "model_name",
            F.lit(split).alias("split_name"),
            *row_count_columns,
            *metrics.columns[1:],
        )

    return rename_precision_column(union_all(map(evaluate_split, HELD_OUT_SPLITS)), k)
