"""Reader for multiple CSV files with different headers in a single query plan.

Spark's CSV reader maps every file's columns by position. This module keeps headers and lines in separate
DataFrames, so callers can resolve each file's column positions from its header and join them to its lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    transform,
    url_decode,
)

from overbank.functions.csv_fields import split_fields, unquoted
from overbank.operators.relational import join_skewed
from overbank.sources.workspace import matching_paths

_NON_BLANK_LINE = r"[ \t]*[^ \t\r\n][^\r\n]*"
_LINES_PER_BLOCK = 4096
_BLANK_LINES = r"(?:[ \t]*+[\r\n])*+"
_LINE_END = r"\r\n?|\n"
_LINE_BLOCK = rf"(?:{_BLANK_LINES}[^\r\n]++){{1,{_LINES_PER_BLOCK}}}+"
_LINE_BLOCK_WITH_BLANKS = rf"(?:[^\r\n]*+(?:{_LINE_END}|\z)){{1,{_LINES_PER_BLOCK}}}+"


@dataclass(frozen=True)
class CsvFiles:
    """CSV files split into ``headers`` (``file_path``, ``header``) and ``lines`` (``file_path``, ``line``)."""

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def from_table(cls, files_df: DataFrame, count_blank: bool = False) -> "CsvFiles":
        """Parse whole files stored in a table, adding a ``line_no`` that starts at 0 after the header.

        With ``count_blank``, numbering includes blank lines, as in an editor, and the header is line 1.
        """
        text = _decode_utf8(col("file_bytes"))
        headers_df = files_df.select(
            "file_path", _parse_header(regexp_extract(text, _NON_BLANK_LINE, 0))
        )
        if count_blank:
            blocks = _all_matches(
                regexp_replace(text, rf"\A{_BLANK_LINES}", ""), _LINE_BLOCK_WITH_BLANKS
            )
            block_lines = split("slab", _LINE_END)
            header_line_no = 1
        else:
            blocks = _all_matches(text, _LINE_BLOCK)
            block_lines = _all_matches(col("slab"), _NON_BLANK_LINE)
            header_line_no = -1
        line_no = col("slab_no") * _LINES_PER_BLOCK + col("position") + header_line_no
        # Repartition by blocks of lines so that large files are parsed in parallel.
        lines_df = (
            files_df.select("file_path", posexplode(blocks).alias("slab_no", "slab"))
            .repartition("file_path", "slab_no")
            .select("*", posexplode(block_lines).alias("position", "line"))
            .select("file_path", line_no.alias("line_no"), "line")
        )
        return cls(
            headers_df,
            lines_df.where(
                (col("line_no") > header_line_no) & col("line").rlike(r"[^ \t]")
            ),
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "CsvFiles":
        """Recursively read the ``*.csv`` files under ``root``. They are read in splits, so there is no size limit."""
        matched_paths = matching_paths(spark, root)
        if not matched_paths:
            raise FileNotFoundError(root)
        path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
        lines_df = spark.read.text(
            root, pathGlobFilter="*.csv", recursiveFileLookup=True
        ).select(
            substr(
                _strip_scheme(path), length(_strip_scheme(lit(matched_paths[0]))) + 2
            ).alias("file_path"),
            _decode_utf8(col("value")).alias("line"),
            struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
                "place"
            ),
        )
        lines_df = lines_df.where(col("line").rlike(_NON_BLANK_LINE))
        first_lines_df = lines_df.groupBy("file_path").agg(
            min_by("line", "place").alias("line")
        )
        # Header rows remain in the data; downstream cleaning drops them because they contain no date or number.
        return cls(
            first_lines_df.select("file_path", _parse_header(col("line"))),
            lines_df.drop("place"),
        )

    def where(self, condition: Column) -> "CsvFiles":
        """Filter the files by a condition on ``file_path``."""
        return CsvFiles(self.headers.where(condition), self.lines.where(condition))

    def fields(self, layouts_df: DataFrame) -> DataFrame:
        """Join the lines to ``layouts_df`` on ``file_path`` and split each line into ``fields``."""
        lines_df = join_skewed(self.lines, layouts_df, ["file_path"])
        return lines_df.withColumn("fields", split_fields(col("line"))).drop("line")


def _decode_utf8(content: Column) -> Column:
    """Decode UTF-8 and strip the byte-order mark. Invalid bytes are replaced so they cannot fail a job."""
    return ltrim(make_valid_utf8(content.cast("string")), lit("\N{BYTE ORDER MARK}"))


def _all_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _parse_header(line: Column) -> Column:
    return transform(split_fields(line), unquoted).alias("header")


def _strip_scheme(path: Column) -> Column:
    return regexp_replace(path, r"^[^/]*:/+", "")
