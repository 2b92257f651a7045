"""Read and write the manually maintained country list, a text file of `name:id` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    get,
    max_by,
    monotonically_increasing_id,
    size,
    split,
    struct,
)

from sunledger.functions.text import trim_end
from sunledger.functions.units import parse_site_key


def write_country_list(lines_df: DataFrame, path: str) -> None:
    """Write a `country_lines` table to a new directory of text files whose names sort in line order."""
    lines_df.orderBy("line_no").select("line_text").write.text(path, lineSep="\n")


def read_country_list(spark: SparkSession, path: str) -> DataFrame:
    """Parse a text file, or a directory of them in name order, into `country_name`, `id_text` and `country_sid`.

    Lines without a colon are skipped. For duplicate names, the last line is kept.
    """
    # Rows within a file block are read in order, so the monotonically increasing id preserves their order.
    line_order = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    fields = split(trim_end("value"), ":")
    lines_df = spark.read.text(path, lineSep="\n").select(
        line_order.alias("order"), fields.alias("pieces")
    )
    return (
        lines_df.filter(size("pieces") > 1)
        .groupBy(get("pieces", 0).alias("country_name"))
        .agg(max_by(get("pieces", 1), "order").alias("id_text"))
        .withColumn("country_sid", parse_site_key("id_text"))
    )
