"""Stage CSV files in a directory so that a file stream reads them in file name order."""

from typing import NamedTuple

from pyspark.sql import functions as F

from ledgerwing.operators.layout import get_partition_count
from ledgerwing.sources.file_stream import set_mtimes_in_path_order
from ledgerwing.sources.tables import create_dataframe
from ledgerwing.sources.text_files import NON_BLANK, FolderFiles, TextFiles


class PartFile(NamedTuple):
    """The source file name and data line count of one output file."""

    file_name: str
    line_count: int


def unpack_csv(
    files: TextFiles, output_dir: str, header: str, order_matters: bool = False
) -> tuple[FolderFiles, list[PartFile]]:
    """Write CSV data lines to a new directory and return its reader and ordered part files.

    Each input file is written separately with a header. A large file produces one output file per
    split, so no single task or micro-batch has to process all of it.
    """
    lines = files.every_line().withColumn(
        "is_data", F.expr(f"NOT is_first AND {NON_BLANK}")
    )
    splits = sorted(
        lines.groupBy("file_name", "stretch").agg(F.count_if("is_data")).collect()
    )
    numbered_splits = [
        (name, split, f"{i:09d}") for i, (name, split, _) in enumerate(splits)
    ]
    splits_df = create_dataframe(
        files.spark, numbered_splits, "file_name string, stretch bigint, no string"
    )
    data_df = lines.filter("is_data").join(splits_df, ["file_name", "stretch"])
    headers_df = splits_df.select("no", F.lit(False), F.lit(header))
    output_df = data_df.select("no", "is_data", "line_text").union(headers_df)
    partitioned_df = output_df.repartition(
        get_partition_count(files.spark, sum(count for *_, count in splits)), "no"
    )
    sorted_df = partitioned_df.sortWithinPartitions("no", "is_data").drop("is_data")
    sorted_df.write.partitionBy("no").text(output_dir)
    set_mtimes_in_path_order(files.spark, output_dir, order_matters)
    part_files = [PartFile(name, line_count) for name, _, line_count in splits]
    return FolderFiles(files.spark, output_dir, line_end="\n"), part_files
