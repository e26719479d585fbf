"""Extract feed files from the archive table into a landing folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaystar.sources.files import FileSystem


def unpack(archive: DataFrame, folder: str, kinds: Iterable[str]) -> None:
    """Write each archived file of the given kinds, byte for byte, to ``<folder>/<kind>/<file_no>.csv``.

    Spark's text writer would append a newline and generate its own file names, so tasks write the files
    directly. Each file is written to a temporary path and renamed once complete, making task retries safe.
    """
    kinds = list(kinds)
    hadoop_fs = FileSystem(archive.sparkSession, folder)
    for kind in kinds:
        hadoop_fs.make_folder(f"{folder}/{kind}")
    folder_uri = (
        hadoop_fs.qualified(folder).removeprefix("file:").replace("s3a://", "s3://", 1)
    )

    def write_partition(rows) -> None:
        from uuid import uuid4

        from pyarrow import fs

        arrow_fs, root = fs.FileSystem.from_uri(folder_uri)
        for row in rows:
            temp_path = f"{root}/{row.feed}/_{uuid4().hex}"
            with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(row.content)
            arrow_fs.move(temp_path, f"{root}/{row.feed}/{row.file_no}.csv")

    num_partitions = max(
        archive.sparkSession.sparkContext.defaultParallelism,
        archive.rdd.getNumPartitions(),
    )
    selected_files = archive.where(F.col("feed").isin(kinds)).repartition(
        num_partitions, "file_no"
    )
    selected_files.selectExpr(
        "feed", "file_no", "binary(content) AS content"
    ).foreachPartition(write_partition)
