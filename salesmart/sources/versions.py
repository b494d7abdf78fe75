"""Versioned tables on plain files: each version is a complete copy of the
table in its own folder, ``v=<number>``, committed by Spark's ``_SUCCESS``
marker. Readers take the greatest committed version; a write that stopped
half-way is never read and is redone by the retry that rewrites its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources import files


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v={version:012d}"


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    found = []
    for name in files.list_dirs(spark, table_dir):
        if name.startswith("v=") and files.is_complete(spark, f"{table_dir}/{name}"):
            found.append(int(name[2:]))
    return sorted(found)


def latest(spark: SparkSession, table_dir: str, below: int | None = None) -> int | None:
    """The greatest committed version (below ``below`` when given), or None."""
    versions = [v for v in committed_versions(spark, table_dir) if below is None or v < below]
    return versions[-1] if versions else None


def read_version(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(table_dir, version))


def write_version(df: DataFrame, table_dir: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(table_dir, version))
