"""Read and write CSV extracts in a landing folder.

An extract is a single file (`cust_info.csv`), numbered files (`cust_info_00001.csv`), or a folder
(`cust_info`) of such files, optionally compressed as `.gz` or `.bz2`. Each file's header is skipped
and fields map to columns by position. Quoting is optional, and quotes inside a quoted field are
escaped by doubling. An empty field is null unless it is quoted.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tallyhouse import files, schemas
from tallyhouse.operators.lookup import lookup
from tallyhouse.runtime import materialize, union_all
from tallyhouse.sources.quotes import (
    detect_multiline_files,
    find_files_with_unclosed_quotes,
)
from tallyhouse.sources.upload import DataValidationError

logger = logging.getLogger(__name__)

_UNSUPPORTED_COMPRESSION_PATTERN = "7z|br|lz4|lzo|rar|snappy|xz|zip|zst|zstd"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def find_extract_paths(spark: SparkSession, landing_dir: str, table: str) -> list[str]:
    """Return the files and folders in `landing_dir` that make up a bronze table's extract.

    Other entries with the same prefix, such as backups, are logged and skipped. An extract file
    with unsupported compression raises an error, because skipping it would lose records.
    """
    extract_name = schemas.get_extract_name(table)
    paths = []
    file_pattern = rf"{extract_name}(_[0-9]+)?\.csv"
    for name in files.list_folder(spark, str(landing_dir)):
        if re.fullmatch(
            rf"{extract_name}|{file_pattern}(\.gz|\.bz2)?", name, re.IGNORECASE
        ):
            paths.append(f"{landing_dir}/{name}")
        elif re.fullmatch(
            rf"{file_pattern}\.({_UNSUPPORTED_COMPRESSION_PATTERN})",
            name,
            re.IGNORECASE,
        ):
            raise ValueError(f"{name} in {landing_dir} must be plain, .gz or .bz2")
        elif name.lower().startswith(extract_name):
            logger.warning(
                "%s in %s is no file of %s and is left out",
                name,
                landing_dir,
                extract_name,
            )
    return paths


def read_extract(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Read a table's extract exactly as delivered; a malformed record fails the read.

    A first pass detects files with multiline fields. Each of those must be read by a single task,
    while all other files remain splittable.
    """
    paths = find_extract_paths(spark, landing_dir, table)
    if not paths:
        raise FileNotFoundError(
            f"no extract {schemas.get_extract_name(table)} in {landing_dir}"
        )
    is_multiline = detect_multiline_files(spark.read.text(paths))
    multiline_paths = [
        files.uri_to_path(uri) for uri in is_multiline if is_multiline[uri]
    ]
    splittable_paths = [
        files.uri_to_path(uri) for uri in is_multiline if not is_multiline[uri]
    ]
    if multiline_paths and (
        malformed_paths := find_files_with_unclosed_quotes(
            spark.read.text(multiline_paths)
        )
    ):
        raise DataValidationError(malformed_paths[0], "quoting")
    path_groups = {
        True: multiline_paths,
        False: splittable_paths if multiline_paths else paths,
    }
    schema = schemas.BRONZE[table]
    return union_all(
        read_csv(spark, group, schema, multi_line)
        for multi_line, group in path_groups.items()
        if group
    )


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType, multi_line: bool
) -> DataFrame:
    """Read CSV files in the extract format; `multi_line` allows line breaks inside fields."""
    return spark.read.schema(schema).csv(
        list(paths),
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
        multiLine=multi_line,
        # Spark reads any field equal to nullValue (the empty string by default) as null, even if
        # quoted. With a sentinel that matches no field, only unquoted empty fields are null.
        nullValue=uuid.uuid4().hex,
        **_CSV_OPTIONS,
    )


def stage_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stage the extracts in a landing folder as an upload for line-by-line validation.

    Files are read in parallel blocks. Each line number is the line's position within its block
    plus the line count of the file's preceding blocks.
    """
    paths_by_table = {
        table: find_extract_paths(spark, landing_dir, table) for table in schemas.BRONZE
    }
    if not any(paths_by_table.values()):
        raise FileNotFoundError(f"no extracts in {landing_dir}")
    lines_df = union_all(
        _read_text_lines(spark, table, paths)
        for table, paths in paths_by_table.items()
        if paths
    )
    position_exprs = (
        "concat(_start, ' ', file_name) AS _block",
        "monotonically_increasing_id() AS _id",
    )
    indexed_df = materialize(lines_df.selectExpr("*", *position_exprs), "lines")
    cumulative_line_count = "sum(_lines) OVER (PARTITION BY file_name ORDER BY _start)"
    offsets_df = (
        indexed_df.groupBy("_block", "file_name", "_start")
        .agg(count("*").alias("_lines"), F.max("_id").alias("_last_id"))
        .selectExpr("_block", f"{cumulative_line_count} - _last_id AS _shift")
    )
    joined_df = lookup(indexed_df, "_block", materialize(offsets_df, "blocks"))
    return joined_df.selectExpr(
        "file_name", "_id + _shift AS line_no", "extract_name", "line_text"
    )


def write_extract(df: DataFrame, folder: str, gzip: bool = False) -> None:
    """Write a DataFrame to a new folder as CSV files that round-trip losslessly."""
    writer = df.write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    writer.csv(str(folder), compression="gzip" if gzip else None, **_CSV_OPTIONS)


def _read_text_lines(spark: SparkSession, table: str, paths: list[str]) -> DataFrame:
    """Read an extract as text lines; `file_name` includes the extract's subfolder, if any."""
    extract_name = schemas.get_extract_name(table)
    relative_path_pattern = f"(?i)/({extract_name}[^/]*(/[^/]+)?)$"
    return spark.read.text(paths).selectExpr(
        f"'{extract_name}' AS extract_name",
        "value AS line_text",
        f"regexp_extract(_metadata.file_path, '{relative_path_pattern}') AS file_name",
        "_metadata.file_block_start AS _start",
    )
