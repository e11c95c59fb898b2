"""Readers for the corpus tables, and delivery of this package to Python workers."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

_PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_ARCHIVE = "loadcurve_llm_tasks.zip"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per session, as ``--py-files`` would.

    The Python code inside tasks imports the package by name; with this, a job
    also works when it was started from a folder that the workers do not see.
    """
    context = spark.sparkContext
    if any(name.endswith(_ARCHIVE) for name in context.listFiles):
        return
    base = os.path.join(tempfile.mkdtemp(prefix="loadcurve-"), _ARCHIVE.removesuffix(".zip"))
    context.addPyFile(shutil.make_archive(
        base, "zip", os.path.dirname(_PACKAGE), os.path.basename(_PACKAGE)))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder: ``documents``, ``pages``, ``embeddings`` and so on."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, underscored until no column of ``df`` has it (case is ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
