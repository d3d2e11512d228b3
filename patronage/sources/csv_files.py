"""Split CSV files into numbered records in parallel, including records with multiline quoted fields.

Spark's multiLine CSV mode reads each file in a single task and discards each record's position and raw text.
This module instead scans files twice as splittable text, without copying them. The first pass computes per-block
statistics: the block's line offset and whether it starts inside a quoted field. The second pass emits the records.

A quote opens a quoted field only at the start of a field. Lines are merged only if they form a well-formed record,
so an unclosed quote invalidates only its own line rather than the rest of the file.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from patronage.operators.joins import broadcast_if_small
from patronage.sources import csv_syntax
from patronage.sources.delivery import ParsedSource, declared_header, parse_source

# A quoted field still open after this many lines is treated as having an unmatched quote.
MAX_RECORD_LINES = 100_000
_BLOCK_KEYS = ["file_name", "block"]
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read lines from a file, directory or glob, along with each line's file path and block offset."""
    text_df = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def parse_files(lines: DataFrame, source: str) -> ParsedSource:
    """Apply `parse_source` to complete files loaded with `read_lines`."""
    records, files = assemble_records(lines, source, declared_header(source))
    return parse_source(records, source, files)


def assemble_records(
    lines: DataFrame, source: str, header: str = ""
) -> tuple[DataFrame, DataFrame]:
    """Build delivery records from complete files loaded with `read_lines`, and flag files starting with ``header``.

    ``record_no`` is the zero-based line number on which a record starts. File path order is used
    as arrival order. Only blocks with a line break inside quotes are shuffled.
    """
    _pin_input_splits(lines.sparkSession)
    line = F.col("line")
    lines = lines.withColumns(
        {
            "position": F.monotonically_increasing_id(),
            "opens": csv_syntax.ends_inside_quotes(line, starts_inside=False).cast(
                "int"
            ),
            "stays": csv_syntax.ends_inside_quotes(line, starts_inside=True).cast(
                "int"
            ),
        }
    )
    blocks = broadcast_if_small(_describe_blocks(lines, header))
    offset_in_block = F.col("position") - F.col("first")
    line_no = F.when(
        offset_in_block.between(0, F.col("lines") - 1),
        F.col("lines_before") + offset_in_block,
    )
    file_changed_error = F.raise_error(
        F.concat("file_name", F.lit(" changed while it was being read"))
    )
    numbered_lines = lines.join(blocks, _BLOCK_KEYS, "left").withColumn(
        "line_no", line_no.otherwise(file_changed_error)
    )

    spans_lines = F.coalesce("spans_lines", F.lit(False))
    records = numbered_lines.where(~spans_lines).select("file_name", "line_no", "line")
    if not blocks.where(spans_lines).isEmpty():
        records = records.union(
            _merge_multiline_records(numbered_lines.where(spans_lines))
        )
    records = records.select(
        F.struct("file_name", F.col("line_no").alias("record_no")).alias("record_id"),
        F.lit(source).alias("source_name"),
        "file_name",
        F.col("line_no").alias("record_no"),
        _strip_carriage_return(line).alias("record_text"),
    )
    return records, blocks.where(F.col("block") == 0).select("file_name", "accepted")


def _pin_input_splits(spark: SparkSession) -> None:
    """Pin the input splits so both passes see the same blocks; by default Spark sizes them by available cores."""
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
        spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _with_quote_state(
    rows: DataFrame, order: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add an ``inside`` column that is 1 if the line starts inside a quoted field.

    ``opens`` and ``stays`` are the end states of a line that starts outside and inside quotes, respectively. If they
    are equal, the line resets the state regardless of earlier lines. After a reset, only lines that toggle it matter.
    """
    preceding_window = order.rowsBetween(Window.unboundedPreceding, -1)
    opens, stays = F.col("opens"), F.col("stays")
    with_toggle_counts = rows.withColumn(
        "reversals", F.count(F.when(opens > stays, 1)).over(preceding_window)
    )
    last_reset = F.last(
        F.when(opens == stays, opens + F.col("reversals")), ignorenulls=True
    ).over(preceding_window)
    return with_toggle_counts.withColumn(
        "inside", (F.coalesce(last_reset, initial_state) + F.col("reversals")) % 2
    )


def _describe_blocks(lines: DataFrame, header: str) -> DataFrame:
    """Compute each block's line count, line offset, initial quote state and the start line of any continued record."""
    # Keep one row per line that opens a field. Aggregate the rest: only the last to close one affects later blocks.
    opening_position = F.when(F.col("opens") == 1, F.col("position")).alias("opening")
    is_header = _strip_carriage_return(F.col("line")).isin(
        header, csv_syntax.BYTE_ORDER_MARK + header
    )
    line_groups = lines.groupBy(*_BLOCK_KEYS, "opens", "stays", opening_position).agg(
        F.count("*").alias("lines"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.min(F.when(is_header, F.col("position"))).alias("header"),
    )
    file_window = Window.partitionBy("file_name")
    ordered_window = file_window.orderBy("block", "last")
    preceding_blocks_window = file_window.orderBy("block").rangeBetween(
        Window.unboundedPreceding, -1
    )
    line_groups = _with_quote_state(line_groups, ordered_window, F.lit(0)).withColumns(
        {
            "lines_before": F.coalesce(
                F.sum("lines").over(preceding_blocks_window), F.lit(0)
            ),
            "first": F.min("first").over(Window.partitionBy(*_BLOCK_KEYS)),
        }
    )
    record_start = F.when(
        F.col("inside") == 0, F.col("lines_before") + F.col("opening") - F.col("first")
    )
    line_groups = line_groups.withColumn(
        "carried",
        F.max(record_start).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    return line_groups.groupBy(*_BLOCK_KEYS, "first", "lines_before").agg(
        F.sum("lines").alias("lines"),
        F.min_by("inside", "last").alias("starts_inside"),
        F.min_by("carried", "last").alias("carried"),
        (F.min_by("inside", "last") + F.max("opens") > 0).alias("spans_lines"),
        F.min("header").eqNullSafe(F.col("first")).alias("accepted"),
    )


def _merge_multiline_records(numbered_lines: DataFrame) -> DataFrame:
    """Merge each line that starts inside quotes with the preceding lines if they form a well-formed record."""
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line_no")
    latest_start = F.max(F.when(F.col("inside") == 0, F.col("line_no"))).over(
        block_window
    )
    annotated_lines = _with_quote_state(
        numbered_lines, block_window, F.col("starts_inside")
    )
    annotated_lines = annotated_lines.withColumn(
        "start", F.coalesce(latest_start, "carried")
    )

    chunk_index = F.floor((F.col("line_no") - F.col("start")) / MAX_RECORD_LINES).alias(
        "overrun"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias(
        "pieces"
    )
    text = F.array_join("pieces.line", "\n")
    should_merge = (
        (F.size("pieces") > 1)
        & (F.col("overrun") == 0)
        & csv_syntax.is_well_formed_record(_strip_carriage_return(text))
    )
    merged_record = F.array(
        F.struct(F.col("start").alias("line_no"), text.alias("line"))
    )
    grouped_lines = annotated_lines.groupBy("file_name", "start", chunk_index).agg(
        sorted_lines
    )
    return grouped_lines.select(
        "file_name",
        F.inline(F.when(should_merge, merged_record).otherwise(F.col("pieces"))),
    )
