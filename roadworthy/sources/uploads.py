"""Read the roster snapshots uploaded by depots, from either a table of files or a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from roadworthy.operators.csv_files import parse_csv_files, require_integers
from roadworthy.sources.files import read_files
from roadworthy.sources.tables import read_table

UPLOAD_ORDER = ("uploaded_at", "file_id")


def read_uploads(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Return one row per upload, with ``file_id``, ``channel``, ``uploaded_at`` and ``csv_text``.

    For a ``.csv`` file in a landing folder, the ID is its path, the channel is the first folder in that path, and
    the upload time is its modification time.
    """
    if csv_folder is None:
        return read_table(spark, data_dir, "roster_files").drop("file_name")
    return read_files(spark, csv_folder, r"\.csv\z").selectExpr(
        "file_path AS file_id",
        "regexp_extract(file_path, '^([^/]*)/', 1) AS channel",
        "modified_at AS uploaded_at",
        "content AS csv_text",
    )


def parse_rosters(uploads_df: DataFrame) -> DataFrame:
    """Parse roster files, rejecting any with a non-integer ``car_type``, since reading it as null could hide a bus."""
    return require_integers(parse_csv_files(uploads_df, "csv_text"), ["car_type"])
