"""Image assets: the upload manifest and file scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest accepted upload, in bytes (10 MiB).
MAX_IMAGE_BYTES = 10 * 1024 * 1024
# File extensions and the image types they declare.
IMAGE_TYPES = {"jpg": "image/jpeg", "jpeg": "image/jpeg", "png": "image/png", "gif": "image/gif",
               "webp": "image/webp", "svg": "image/svg+xml", "avif": "image/avif"}


def declared_type(path_col) -> F.Column:
    """Media type declared by a file name's extension (application/octet-stream when unknown)."""
    ext = F.lower(F.regexp_extract(path_col, "\\.([A-Za-z0-9]+)\\z", 1))
    mapping = F.create_map(*[x for k, v in IMAGE_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(mapping[ext], F.lit("application/octet-stream"))


def read_image_files(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Scan a folder of uploaded files into the columns that :func:`ingest_images` takes."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(
        F.col("path").alias("file_id"), F.lit(folder).alias("folder"),
        F.regexp_extract("path", "([^/]+)\\z", 1).alias("file_name"), declared_type(F.col("path")).alias("mimetype"),
        "content", F.col("modificationTime").alias("uploaded_at"),
    )


def ingest_images(files: DataFrame) -> DataFrame:
    """Asset manifest: one row per folder and file name, and one per refused file.

    Declared image types of up to 10 MiB are accepted as data URIs. A later
    upload of the same name into the same folder replaces the earlier one. The
    latest file is found without its content, which then moves once.
    """
    assessed = files.withColumn(
        "outcome",
        F.when(~F.coalesce(F.col("mimetype").startswith("image/"), F.lit(False)), "not_an_image")
        .when(F.octet_length("content") > MAX_IMAGE_BYTES, "too_large").otherwise("accepted"))
    latest = assessed.where("outcome = 'accepted'").groupBy("folder", "file_name").agg(
        F.max_by("file_id", F.struct("uploaded_at", "file_id")).alias("file_id"), F.count("*").alias("uploads"))
    stem = F.regexp_replace("file_name", "\\.[^/.]+\\z", "")
    uri = F.concat(F.lit("data:"), "mimetype", F.lit(";base64,"), F.regexp_replace(F.base64("content"), "[\\r\\n]", ""))
    manifest = assessed.where("outcome = 'accepted'").join(latest.select("file_id", "uploads"), "file_id").select(
        "file_id", "folder", "file_name", F.concat_ws("/", "folder", stem).alias("public_id"), "mimetype",
        uri.alias("data_uri"), "uploads", "outcome")
    refused = assessed.where("outcome <> 'accepted'").select(
        "file_id", "folder", "file_name", F.lit(None).cast("string").alias("public_id"), "mimetype",
        F.lit(None).cast("string").alias("data_uri"), F.lit(1).cast("long").alias("uploads"), "outcome")
    return manifest.unionByName(refused)
