"""Readers for line-oriented text files stored in a directory or a Parquet archive.

Both sources return ``file_name`` and ``line_text`` columns, so the CSV and JSON readers work with
either. Neither requires a single task to read a whole file: very large files are read in splits.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ledgerwing.sources import storage
from ledgerwing.sources.file_stream import build_file_stream_reader

ARCHIVE_SCHEMA = "file_name string, line_no bigint, line_text string"
LINES_PER_STRETCH = 1_000_000
NON_BLANK = "trim(line_text) != ''"


@dataclass(frozen=True)
class FolderFiles:
    """Text files under a directory, optionally filtered by a glob on their relative path.

    Lines may end in LF, CR or CRLF, unless ``line_end`` specifies one of these separators.
    """

    spark: SparkSession
    folder: str
    pattern: str | None = None
    line_end: str | None = None

    def lines(self, skip_header: bool = False) -> DataFrame:
        """Read the non-blank lines, each with its file path relative to the directory."""
        return self._lines(self.spark.read, skip_header)

    def every_line(self) -> DataFrame:
        """Read all lines, with a split offset (``stretch``) and file header flag (``is_first``)."""
        return _flag_first_lines(self._load(self.spark.read))

    def stream_lines(
        self, skip_header: bool = False, files_per_batch: int = 1
    ) -> DataFrame:
        """Stream the same rows as :meth:`lines`, picking up new files as they arrive."""
        return self._lines(
            build_file_stream_reader(self.spark, files_per_batch), skip_header
        )

    def header(self) -> str | None:
        """Return the first line of an arbitrary file, or None if all files are empty."""
        first_row = (
            self.spark.read.options(recursiveFileLookup=True).text(self._path).first()
        )
        return first_row and first_row[0]

    @property
    def _path(self) -> str:
        return f"{self.folder}/{self.pattern}" if self.pattern else self.folder

    def _lines(
        self, reader: DataFrameReader | DataStreamReader, skip_header: bool
    ) -> DataFrame:
        lines = self._load(reader)
        lines = (
            _flag_first_lines(lines).filter("NOT is_first") if skip_header else lines
        )
        return lines.select("file_name", "line_text").filter(NON_BLANK)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        reader = reader.schema("line_text string").options(recursiveFileLookup=True)
        if self.line_end:
            reader = reader.option("lineSep", self.line_end)
        split_offset = F.col("_metadata.file_block_start").alias("stretch")
        lines = reader.text(self._path)
        return lines.select(
            self._file_name().alias("file_name"), "line_text", split_offset
        )

    def _file_name(self) -> Column:
        """Extract the relative path from the file URI, decoding only the rare URIs with escapes."""
        root = storage.uri_without_scheme(self.spark, self.folder).rstrip("/") + "/"
        uri = F.col("_metadata.file_path")
        relative_path = F.substr(uri, F.instr(uri, root) + len(root))
        decoded = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
        return F.when(uri.contains("%"), decoded).otherwise(relative_path)


@dataclass(frozen=True)
class ArchivedFiles:
    """Text files archived as Parquet rows of file name, 1-based line number and line text."""

    spark: SparkSession
    archive: str
    pattern: str | None = None

    def lines(self, skip_header: bool = False) -> DataFrame:
        """Read the non-blank lines of the files whose names match the glob pattern."""
        df = self._rows().filter("line_no > 1") if skip_header else self._rows()
        return df.select("file_name", "line_text").filter(NON_BLANK)

    def every_line(self) -> DataFrame:
        """Read all lines, with a split index (``stretch``) and file header flag (``is_first``)."""
        position_exprs = (
            f"line_no div {LINES_PER_STRETCH} AS stretch",
            "line_no = 1 AS is_first",
        )
        return self._rows().selectExpr("file_name", "line_text", *position_exprs)

    def header(self) -> str | None:
        """Return the first line of an arbitrary file, or None if there are no files."""
        first_row = self._rows().filter("line_no = 1").select("line_text").first()
        return first_row and first_row[0]

    def _rows(self) -> DataFrame:
        df = self.spark.read.schema(ARCHIVE_SCHEMA).parquet(self.archive)
        if self.pattern is None:
            return df
        # Unlike the full glob, its literal prefix can be pushed down to skip row groups.
        file_name = F.col("file_name")
        prefix = re.split(r"[*?\[{]", self.pattern)[0]
        return df.filter(
            file_name.startswith(prefix) & file_name.rlike(_glob_to_regex(self.pattern))
        )


TextFiles = FolderFiles | ArchivedFiles


def open_files(
    spark: SparkSession, data_dir: str, feed: str, pattern: str | None = None
) -> TextFiles:
    """Open a feed from the ``<feed>`` directory, falling back to ``<feed>_lines.parquet``."""
    if storage.is_folder(spark, f"{data_dir}/{feed}"):
        return FolderFiles(spark, f"{data_dir}/{feed}", pattern)
    return ArchivedFiles(spark, f"{data_dir}/{feed}_lines.parquet", pattern)


def _flag_first_lines(lines: DataFrame) -> DataFrame:
    """Add an ``is_first`` column that flags the first line of each file.

    The input must come directly from a scan so that lines are still in file order. This is needed
    because the text reader provides no line numbers, and the CSV reader, which can skip a header,
    also drops lines that contain only tabs or other control characters.
    """

    def flag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_file = None
        for batch in filter(len, batches):
            file_names = batch["file_name"]
            is_new_file = (
                np.diff(file_names.dictionary_encode().indices.to_numpy(), prepend=0)
                != 0
            )
            is_new_file[0], prev_file = (
                file_names[0].as_py() != prev_file,
                file_names[-1].as_py(),
            )
            yield batch.append_column(
                "is_first", is_new_file & (batch["stretch"].to_numpy() == 0)
            )

    return lines.mapInArrow(
        flag_batches, f"{lines.schema.toNullable().toDDL()}, is_first boolean"
    )


def _glob_to_regex(pattern: str) -> str:
    """Convert a glob with ``*``, ``?``, ``[a-z]`` and ``{a,b}`` to an equivalent path regex."""

    def translate_token(match: re.Match) -> str:
        token = match.group()
        if token.startswith("{") and len(token) > 1:
            return "(?:" + "|".join(map(translate_glob, token[1:-1].split(","))) + ")"
        if token.startswith("[") and len(token) > 1:
            return token.replace("[!", "[^")
        return {"*": "[^/]*", "?": "[^/]"}.get(token, re.escape(token))

    def translate_glob(glob: str) -> str:
        return re.sub(r"\{[^}]*\}|\[[^\]]+\]|.", translate_token, glob)

    return rf"\A{translate_glob(pattern)}(?:/|\z)"
