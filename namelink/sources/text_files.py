"""Readers and writers for UTF-8 text files: the training corpus, name lists and the tab-separated match list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.functions.text import strip_white_space

# Longer name lists are split into multiple files so that no single task writes the whole list.
MAX_LINES_PER_FILE = 2_000_000


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as (text), one document per line, including blank lines. Raise if the path is missing."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("text")


def write_corpus(lines: DataFrame, path: str) -> None:
    """Write the `line_text` column to a new directory of text files without headers."""
    lines.select("line_text").write.text(path)


def read_name_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory with one name per line as (company_name, n_lines).

    The first line of each file is a header, even if blank. Names are trimmed, and commas and quotes are read literally.
    Large files are split across tasks; each header is found in its file's first block and subtracted from the counts.
    """
    lines = spark.read.text(path, recursiveFileLookup=True)
    headers_df = (
        lines.filter("_metadata.file_block_start = 0")
        .selectExpr(
            "value", "_metadata.file_path", "monotonically_increasing_id() AS position"
        )
        .groupBy("file_path")
        .agg(F.min_by("value", "position").alias("value"))
    )
    return (
        lines.selectExpr("value", "1 AS n_lines")
        .union(headers_df.selectExpr("value", "-1"))
        .groupBy(strip_white_space("value").alias("company_name"))
        .agg(F.sum("n_lines").alias("n_lines"))
        .filter("n_lines > 0 AND company_name != ''")
    )


def write_name_list(lines: DataFrame, path: str) -> None:
    """Write (file_name, line_no, line_text) to a new directory of text files, each starting with a header line."""
    chunked_df = lines.selectExpr(
        "file_name",
        f"line_no DIV {MAX_LINES_PER_FILE} AS section",
        "line_no",
        "line_text",
    )
    headers_df = (
        chunked_df.groupBy("file_name", "section")
        .agg(F.expr("max(if(line_no = 1, line_text, NULL)) AS header"))
        .selectExpr(
            "file_name", "section", "NULL AS line_no", "nvl(header, 'company_name')"
        )
    )
    (
        chunked_df.filter("line_no != 1")
        .union(headers_df)
        .selectExpr(
            "concat(md5(file_name), '-', section) AS file", "line_no", "line_text"
        )
        .repartition("file")
        .sortWithinPartitions("file", F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy("file")
        .text(path)
    )


def write_match_list(matches: DataFrame, path: str) -> None:
    """Overwrite a directory with unquoted, tab-separated lines of assignee, registry name and two-decimal score."""
    score = F.col("sim").cast("decimal(3, 2)").cast("string")
    matches.select(
        F.concat_ws("\t", "patent_company", "industry_company", score)
    ).write.mode("overwrite").text(path)
