"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import json
import re
import tempfile
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tunefold.errors import ResumeMismatchError, TunefoldError
from tunefold.sources import files
from tunefold.sources.parquet import write_table

_ARGUMENTS_FILE = "arguments.json"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise TunefoldError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tunefold-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if provided, otherwise a unique path under the checkpoint folder."""
    return (
        str(out_dir).rstrip("/")
        if out_dir
        else f"{get_checkpoint_folder(spark)}/{files.unique_name('tunefold')}"
    )


def prepare_resumable_folder(
    spark: SparkSession, out_dir: str | None, data_dir: str, **arguments: object
) -> str:
    """Prepare and return the output folder of a resumable job.

    The first run records the arguments that its results depend on. Resuming with different arguments
    raises ``ResumeMismatchError``, because it would mix the results of two different runs.
    """
    folder = resolve_output_folder(spark, out_dir)
    path = f"{folder}/{_ARGUMENTS_FILE}"
    current_args = json.loads(
        json.dumps(
            {"data_dir": files.to_absolute_path(spark, data_dir), **arguments},
            default=str,
        )
    )
    saved_args = files.read_json(spark, path)
    if saved_args is None:
        files.write_json(spark, path, current_args)
    elif saved_args != current_args:
        raise ResumeMismatchError(
            f"{folder} was started with {saved_args}, not {current_args}"
        )
    return folder


def prepare_run_once_folder(
    spark: SparkSession,
    out_dir: str | None,
    data_dir: str,
    outputs: Sequence[str],
    **arguments: object,
) -> str:
    """Like :func:`prepare_resumable_folder`, for a job that writes ``outputs`` and must not run twice.

    The last output is the completion marker and must not exist. The others may exist only if an
    earlier attempt of the same job wrote them.
    """
    folder = resolve_output_folder(spark, out_dir)
    outputs_to_check = (
        outputs[-1:] if files.exists(spark, f"{folder}/{_ARGUMENTS_FILE}") else outputs
    )
    files.require_absent(spark, *(f"{folder}/{name}" for name in outputs_to_check))
    return prepare_resumable_folder(
        spark, folder, data_dir, outputs=outputs, **arguments
    )


def run_stage_if_needed(
    spark: SparkSession, folder: str, stage_name: str, write: Callable[[str], object]
) -> str:
    """Return a stage's output folder, first calling ``write`` on a new one if the stage has not completed."""
    marker_path = f"{folder}/{stage_name}.json"
    if not files.exists(spark, marker_path):
        attempt_name = files.unique_name(stage_name)
        write(f"{folder}/{attempt_name}")
        files.write_json(spark, marker_path, {"folder": attempt_name})
    return f"{folder}/{files.read_json(spark, marker_path)['folder']}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the checkpoint folder and truncate its lineage."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write a Parquet table so the optimiser knows its actual size.

    This lets a small result derived from large inputs be broadcast, avoiding a shuffle of the other
    side of a join.
    """
    return write_table(
        frame,
        f"{get_checkpoint_folder(frame.sparkSession)}/{files.unique_name('tunefold-table')}",
    )
