"""CSV feed reader that resolves columns by header name and tracks each record's position in its file.

``spark.read.csv`` is unsuitable for a folder of feed files: it applies one header to all files, reports
no record positions, and cannot split a file whose quoted fields may contain newlines. Files are
therefore read as text and parsed with Spark's string functions. Small files need no shuffle; large
files are read in parallel blocks. Both code paths produce the same records or raise the same error.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quaystar.execution import stage
from quaystar.model.spec import Feed
from quaystar.operators.ordered import number_rows
from quaystar.operators.relational import aggregate, project
from quaystar.sources.files import require_path

# A file, a folder of files, or a list of files.
Paths = str | list[str]

# Files up to this size are read whole, without splitting.
SMALL_FILE_BYTES = 16 * 1024 * 1024
# Size limit for multiline records, since an unmatched quote would consume every line up to the next quote.
MAX_RECORD_BYTES = 128 * 1024
# Size of the ``record_no`` range reserved for each file.
_RECORDS_PER_FILE = 1 << 38

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_TEXT = r'"(?:[^"]++|"")*+'


def read_csv_files(
    spark: SparkSession,
    path: Paths,
    feed: Feed,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> DataFrame:
    """Read UTF-8 CSV files into records with ``file``, a 1-based ``position`` and the feed's fields.

    Fields are unquoted but otherwise unchanged. Empty or missing fields become empty strings, and columns
    not in the feed schema are ignored. An unterminated quoted field, or a multiline record larger
    than ``MAX_RECORD_BYTES``, raises an error identifying the file and record.
    """
    max_file_bytes = _max_file_size(_list_files(spark, path))
    return _parse_fields(
        _read_raw_records(spark, path, feed, max_file_bytes, small_file_bytes), feed
    )


def read_csv_feed(
    spark: SparkSession,
    path: Paths,
    feed: Feed,
    small_file_bytes: int = SMALL_FILE_BYTES,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Read records like :func:`read_csv_files`, adding the ``record_no`` and ``received_on`` columns that loads need.

    Files with non-numeric names come first, sorted by name, followed by numbered files in numeric order.
    ``received_on`` is the file's last-modified date. The records are staged, so a job that
    makes several passes reads the text only once. To avoid listing the files again, pass a ``listing``
    of exactly these files from :func:`describe_files`.
    """
    if listing is None:
        listing = _list_files(spark, path)
    max_file_bytes = _max_file_size(listing)
    files = with_arrival_order(listing)
    records = _parse_fields(
        _read_raw_records(spark, path, feed, max_file_bytes, small_file_bytes), feed
    )
    numbered = records.join(files, "file").withColumn(
        "record_no", F.expr(f"arrival * {_RECORDS_PER_FILE} + position")
    )
    return stage(
        numbered.select("record_no", "received_on", "file", "position", *feed.columns),
        feed.name,
    ).rows


def with_arrival_order(files: DataFrame) -> DataFrame:
    """Add ``arrival``, a 1-based sequence number determined only by the ``file`` name."""
    return number_rows(
        files.withColumn("file_no", file_number("file")), ["file_no", "file"], "arrival"
    )


def file_number(path_column: str) -> Column:
    """Extract the number from a file name such as ``deliveries/120.csv``, or return null for a non-numeric name."""
    return F.regexp_extract(path_column, r"/(-?[0-9]+)\.[^/]*\z", 1).try_cast("bigint")


def describe_files(files: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``file``, ``length`` and ``received_on`` from a ``binaryFile`` source without reading file contents."""
    return files.selectExpr(
        *extra_columns,
        "_metadata.file_path AS file",
        "length",
        "to_date(modificationTime) AS received_on",
    )


def _list_files(spark: SparkSession, path: Paths) -> DataFrame:
    return describe_files(
        spark.read.format("binaryFile").load(
            require_path(spark, path) if isinstance(path, str) else path
        )
    )


def _max_file_size(listing: DataFrame) -> int:
    return listing.agg(F.max("length")).first()[0] or 0


def _field_pattern(separator: str) -> str:
    return rf'(?:{_QUOTED_TEXT}"?)?+[^{re.escape(separator)}\n]*+'


def _ends_in_quotes(text: Column, separator: str) -> Column:
    """Check whether ``text``, parsed from the start of a record, ends inside a quoted field."""
    field_regex = rf'(?:{_QUOTED_TEXT}"|(?!"))[^{re.escape(separator)}]*+'
    return text.rlike(rf"\A(?:{field_regex}{re.escape(separator)})*+{_QUOTED_TEXT}\z")


def _malformed_quote_error() -> Column:
    message = f"record %d of %s has a quoted field that does not close within {MAX_RECORD_BYTES} bytes"
    return F.raise_error(F.format_string(message, "position", "file"))


def _read_raw_records(
    spark: SparkSession,
    path: Paths,
    feed: Feed,
    max_file_bytes: int,
    small_file_bytes: int,
) -> DataFrame:
    """Read each raw ``record`` with its ``file``, ``position`` and the column ``layout`` from the file's header."""
    is_small = F.col("_metadata.file_size") <= small_file_bytes
    records = _small_file_records(
        spark.read.text(path, wholetext=True).where(is_small), feed
    )
    if max_file_bytes <= small_file_bytes:
        return records
    lines = spark.read.text(path, lineSep="\n").where(~is_small)
    return records.unionByName(_large_file_records(lines, feed))


def _small_file_records(files: DataFrame, feed: Feed) -> DataFrame:
    field_regex = _field_pattern(feed.separator)
    record_regex = (
        rf"(?!\r?(?:\n|\z)){field_regex}(?:{re.escape(feed.separator)}{field_regex})*+"
    )
    content = F.col("value")
    content = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    is_oversized = (F.octet_length("record") > MAX_RECORD_BYTES) & F.col(
        "record"
    ).contains("\n")
    is_unterminated = (F.col("position") == F.col("last")) & _ends_in_quotes(
        F.col("record"), feed.separator
    )
    return (
        project(
            files,
            file="_metadata.file_path",
            records=F.regexp_extract_all(content, F.lit(record_regex), 0),
        )
        .transform(_with_layout, F.get("records", 0), feed)
        .withColumn("last", F.size("records") - 1)
        .select(
            "file",
            "layout",
            "last",
            F.posexplode("records").alias("position", "record"),
        )
        .where(
            F.when(is_oversized | is_unterminated, _malformed_quote_error()).otherwise(
                F.col("position") > 0
            )
        )
        .drop("last")
    )


def _large_file_records(lines: DataFrame, feed: Feed) -> DataFrame:
    numbered = stage(_number_lines(lines, feed.separator), "csv-lines").rows
    multiline_stats = aggregate(
        numbered.where("NOT whole"),
        "file",
        "position",
        size="sum(octet_length(line) + 1) - 1",
        closed="any(closes)",
    )
    # Validate record sizes before collecting each record's lines into a single task.
    multiline_stats.where(f"size > {MAX_RECORD_BYTES} OR NOT closed").select(
        _malformed_quote_error()
    ).collect()
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_no", "line")))
    multiline_records = aggregate(
        numbered.where("NOT whole"),
        "file",
        "position",
        record=F.array_join(sorted_lines["line"], "\n"),
    )
    records = project(
        numbered.where("whole"), "file", "position", record="line"
    ).unionByName(multiline_records)
    layouts = _with_layout(records.where("position = 0"), F.col("record"), feed).select(
        "file", "layout"
    )
    # Stage the layouts so Spark knows they are small enough to broadcast before it starts shuffling the records.
    return records.where("position > 0").join(
        stage(layouts, "csv-layouts").rows, "file"
    )


def _number_lines(lines: DataFrame, separator: str) -> DataFrame:
    """Assign each line its record's ``position`` and flag whether it is the ``whole`` record or ``closes`` it.

    A block may start inside a quoted field, so it is parsed for both initial states. A pass over the small set of
    per-block aggregates then resolves each block's actual initial state and record offset.
    """
    block_window = Window.partitionBy("file", "block").orderBy("line_no")
    file_window = Window.partitionBy("file").orderBy("block")
    lines = project(
        lines,
        file="_metadata.file_path",
        block="_metadata.file_block_start",
        line_no=F.monotonically_increasing_id(),
        line="value",
        opens=F.col("value").contains('"') & _ends_in_quotes(F.col("value"), separator),
        stays=~F.col("value").contains('"')
        | _ends_in_quotes(F.concat(F.lit('"'), "value"), separator),
    )
    lines = _track_quotes(lines, block_window)

    def starts_record(in_quotes_column: str) -> Column:
        return (~F.col(in_quotes_column) & ~F.col("line").isin("", "\r")).cast("bigint")

    blocks = aggregate(
        lines,
        "file",
        "block",
        opens="max_by(if(from_outside, stays, opens), line_no)",
        stays="max_by(if(from_inside, stays, opens), line_no)",
        if_outside=F.sum(starts_record("from_outside")),
        if_inside=F.sum(starts_record("from_inside")),
    )
    record_count = F.expr("if(from_outside, if_inside, if_outside)")
    record_offset = F.sum(record_count).over(file_window) - record_count
    blocks = project(
        _track_quotes(blocks, file_window),
        "file",
        "block",
        begins_inside="from_outside",
        earlier=record_offset,
    )
    return project(
        lines.join(blocks, ["file", "block"])
        .selectExpr("*", "if(begins_inside, from_inside, from_outside) AS inside")
        .where(F.col("inside") | (starts_record("inside") == 1)),
        "file",
        "block",
        "line_no",
        "line",
        position=F.col("earlier")
        + F.sum(starts_record("inside")).over(block_window)
        - 1,
        whole="NOT inside AND NOT opens",
        closes="inside AND NOT stays",
    )


def _track_quotes(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Flag whether each text segment starts inside quotes, for both initial states (``from_outside``, ``from_inside``).

    ``opens`` and ``stays`` indicate whether a segment ends inside quotes when it starts outside or inside them,
    respectively. Each segment thus preserves, toggles or resets the state; only toggles since the last reset matter.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_parity = (
        F.count_if(F.expr("opens AND NOT stays")).over(preceding_window) % 2 == 1
    )
    reset_state = F.last(
        F.expr("if(opens = stays, opens <> flipped, NULL)"), ignorenulls=True
    ).over(preceding_window)
    return project(
        segments.withColumn("flipped", toggle_parity).withColumn(
            "settled", reset_state
        ),
        *segments.columns,
        from_outside="flipped <> coalesce(settled, false)",
        from_inside="flipped <> coalesce(settled, true)",
    )


def _split(record: Column, separator: str) -> Column:
    """Split a record into fields, preserving quotes."""
    line = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    field_regex = F.lit(f"({_field_pattern(separator)}){re.escape(separator)}")
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), field_regex, 1
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(line, re.escape(separator))
    )


def _unquote(field: str) -> str:
    """Build a SQL expression that unquotes and unescapes a field if it is quoted."""
    unescaped = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"') AND endswith({field}, '"'), {unescaped}, {field})"""


def _with_layout(files: DataFrame, header: Column, feed: Feed) -> DataFrame:
    """Add ``layout``, an array of each feed field's index in the header, or -1 if it is missing."""
    indexes = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in feed.columns
    )
    split = files.withColumn("names", _split(header, feed.separator))
    unquoted = split.withColumn(
        "names", F.expr(f"transform(names, name -> {_unquote('name')})")
    )
    return unquoted.withColumn("layout", F.expr(f"array({indexes})"))


def _parse_fields(records: DataFrame, feed: Feed) -> DataFrame:
    split = records.withColumn("fields", _split(F.col("record"), feed.separator))
    raw_fields = {
        name: f"get(fields, layout[{index}])" for index, name in enumerate(feed.columns)
    }
    unquoted_fields = {name: f"coalesce({_unquote(name)}, '')" for name in feed.columns}
    return project(
        project(split, "file", "position", **raw_fields),
        "file",
        position="bigint(position)",
        **unquoted_fields,
    )
