"""Batch jobs.

Each job is a function that takes a Spark session and a data directory and returns a DataFrame. The
following arguments have the same meaning in every job that accepts them:

``out_dir``
    The output directory. Defaults to a new directory under ``spark.checkpoint.dir``.
``models_dir``
    The output directory of a training job, used instead of the data directory's saved models. The
    plays are then encoded with the dictionaries that those models were trained with.
``index_dir``
    The output directory of an indexing job, read instead of the raw plays.
``model``
    A model name. Defaults to the model currently being served.

Each job module has a companion ``_sql`` module that defines the exact results in plain DuckDB SQL.
"""
