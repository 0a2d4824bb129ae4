"""Restore text files from archive tables with one row per line, as input for file-based jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, collect_list, concat, expr, lit

from screenpick.sources.scratch import scratch_path

NAME_FOLDER = "archived"

_BYTE_ORDER_MARK = "\ufeff"
_BOM_LINES_PER_PART = 10_000


def encode_folder_name() -> Column:
    """Hex-encode ``file_name`` as a path-safe partition value; :func:`decode_file_name` is the inverse."""
    return expr("concat('x', hex(file_name))").alias(NAME_FOLDER)


def decode_file_name() -> Column:
    """Decode each line's original file name from the partition path when reading restored files."""
    encoded = f"substring_index(substring_index(_metadata.file_path, '{NAME_FOLDER}=x', -1), '/', 1)"
    return expr(f"string(unhex({encoded}))")


def escape_line(*, shield_mark: bool = True) -> Column:
    """Escape ``line`` so that it round-trips through a text file unchanged.

    A trailing carriage return is doubled, since one is read as part of the line ending. With ``shield_mark``, an empty
    line is added before any line starting with a byte order mark (BOM), which is stripped at the start of a part file.
    """
    line_expr = r"if(endswith(line, '\r'), concat(line, '\r'), line)"
    bom_safe_expr = (
        rf"if(startswith(line, '\uFEFF'), concat('\n', {line_expr}), {line_expr})"
    )
    return expr(bom_safe_expr if shield_mark else line_expr).alias("line")


def restore_files(lines: DataFrame) -> str:
    """Write ``(file_name, line)`` rows as text to a new scratch directory, and return its path.

    Each archived file becomes a partition directory of part files, so that large files can be written in parallel.
    """
    output_dir = scratch_path(lines.sparkSession, "files")
    lines.select(encode_folder_name(), escape_line()).write.partitionBy(
        NAME_FOLDER
    ).text(output_dir)
    return output_dir


def write_exact_lines(lines: DataFrame, output_dir: str, *partition_by: str) -> None:
    """Write ``(file_name, line)`` rows, partitioned by ``partition_by`` and file name, without adding empty lines.

    Readers strip one byte order mark (BOM) at the start of a part file, so lines that begin with a BOM are written
    to separate part files, each prefixed with an extra BOM.
    """
    partition_cols = [*partition_by, NAME_FOLDER]
    has_bom = col("line").startswith(_BYTE_ORDER_MARK)
    escaped = lines.select(
        *partition_by, encode_folder_name(), escape_line(shield_mark=False)
    )
    escaped.where(~has_bom).write.partitionBy(partition_cols).text(output_dir)
    if not lines.where(has_bom).isEmpty():
        chunk_id = expr(f"monotonically_increasing_id() div {_BOM_LINES_PER_PART}")
        text = concat(lit(_BYTE_ORDER_MARK), array_join(collect_list("line"), "\n"))
        chunks = (
            escaped.where(has_bom)
            .withColumn("run", chunk_id)
            .groupBy(*partition_cols, "run")
            .agg(text)
            .drop("run")
        )
        chunks.write.mode("append").option("maxRecordsPerFile", 1).partitionBy(
            partition_cols
        ).text(output_dir)


def restore_numbered_file(lines: DataFrame) -> str:
    """Write ``(line_no, line)`` rows as text part files sorted by line number, and return the output directory."""
    output_dir = scratch_path(lines.sparkSession, "file")
    lines.orderBy("line_no").select(escape_line()).write.text(output_dir)
    return output_dir
