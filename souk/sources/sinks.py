"""Writers: JSON exports of nested reports and Parquet run folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def export_json(df: DataFrame, path: str) -> str:
    """Write a report as JSON lines, keeping NULL fields and empty arrays."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def write_tables(frames: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> str:
    """Write each named DataFrame to ``folder/<name>``; a run folder is never the input folder."""
    for name, df in frames.items():
        target = os.path.join(folder, name)
        if fmt == "json":
            export_json(df, target)
        else:
            df.write.mode("overwrite").parquet(target)
    return folder
