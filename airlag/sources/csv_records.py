"""Extract records from CSV files read in blocks, where quoted values may span multiple lines.

A task cannot know whether its block starts inside quotes. Each segment of lines (the `stretch`
column) is therefore parsed for both cases, and a prefix scan per file determines which one applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airlag.operators.joins import join_lookup
from airlag.sources.scratch import materialize

_LINES_PER_STRETCH = 10_000
_SEGMENT_KEY = ("file_path", "stretch")

# A quote opens a value only at the start of a field; inside a value it is escaped by doubling.
_OPEN_QUOTED_VALUE_PATTERN = '"[^"]*+(?:""[^"]*+)*+'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:(?:{_OPEN_QUOTED_VALUE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_VALUE_PATTERN}\z'


def extract_data_records(lines: DataFrame) -> DataFrame:
    """Return the `file_path` and `record` text of each non-empty record, excluding headers.

    `lines` has `file_path`, `block` (starting byte offset), `line_no` (zero-based per block),
    `is_header` and `line`. Only files that contain multiline values are shuffled.
    """
    file_stats = lines.groupBy("file_path").agg(
        F.bool_or(_ends_in_quotes(F.col("line"))).alias("spans_lines"),
        F.expr("count_if(line_no = 0) AS blocks"),
    )
    block_counts = {
        row.file_path: row.blocks for row in file_stats.filter("spans_lines").collect()
    }
    is_multiline_file = F.col("file_path").isin(list(block_counts))
    single_line_df = lines.filter(~is_multiline_file & ~F.col("is_header"))
    records = single_line_df.selectExpr("file_path", "line AS record")
    if block_counts:
        records = records.union(
            _assemble_multiline_records(
                lines.filter(is_multiline_file), sum(block_counts.values())
            )
        )
    return records.filter("record <> ''")


def _ends_in_quotes(line: Column) -> Column:
    return line.contains('"') & line.rlike(_ENDS_IN_QUOTES_PATTERN)


def _assemble_multiline_records(lines: DataFrame, num_partitions: int) -> DataFrame:
    numbered_lines = _with_record_numbers(lines, num_partitions).filter("record_no > 0")
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_no", "line")))
    return (
        numbered_lines.repartition(num_partitions, "record_no")
        .groupBy("file_path", "record_no")
        .agg(F.array_join(sorted_lines["line"], "\n").alias("record"))
        # Row order is nondeterministic after a shuffle, and random splits depend on it.
        .sortWithinPartitions("file_path", "record_no")
        .drop("record_no")
    )


def _with_record_numbers(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Add `record_no`, the number of records in the same file that end before each line."""
    line = F.col("line")
    # Arrays such as `open` are indexed by initial state: 0 is outside quotes, 1 is inside.
    end_states = F.array(
        _ends_in_quotes(line), _ends_in_quotes(F.concat(F.lit('"'), line))
    )
    # A block has fewer segments than bytes, so segment IDs increase monotonically within a file.
    segment_id = F.expr(f"block + line_no div {_LINES_PER_STRETCH}")
    segmented_lines = lines.withColumns(
        {"stretch": segment_id, "open": end_states.cast("array<int>")}
    )

    segment_window = Window.partitionBy(*_SEGMENT_KEY).orderBy("line_no")
    ended_counts = F.array(
        *(_sum_preceding(1 - F.col("open")[state], segment_window) for state in (0, 1))
    )
    propagated_lines = _propagate_quote_state(
        segmented_lines.repartition(num_partitions, *_SEGMENT_KEY), segment_window
    )
    line_states = materialize(propagated_lines.withColumn("ended", ended_counts))

    last_state = F.max_by(F.struct("open", "ended"), "line_no").alias("last")
    segments = (
        line_states.groupBy(*_SEGMENT_KEY)
        .agg(last_state)
        .select(*_SEGMENT_KEY, "last.*")
    )
    file_window = Window.partitionBy("file_path").orderBy("stretch")
    segment_starts = (
        _propagate_quote_state(segments, file_window)
        .withColumn("start", F.lag(F.col("open")[0], 1, 0).over(file_window))
        .withColumn(
            "earlier",
            _sum_preceding(F.expr("ended[start] + 1 - open[start]"), file_window),
        )
        .select(*_SEGMENT_KEY, "start", "earlier")
    )
    joined_df = join_lookup(line_states, materialize(segment_starts), _SEGMENT_KEY)
    return joined_df.withColumn("record_no", F.expr("earlier + ended[start]"))


def _propagate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Rebase `open` (whether a row ends inside quotes) from the row's start to the window's start.

    Each row preserves the state (0, 1), toggles it (1, 0) or resets it to a constant (0, 0 or 1, 1).
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reset_offset = F.max(F.expr("if(open[0] = open[1], flips - open[0], NULL)")).over(
        running_window
    )
    end_states = (
        F.expr(f"int(coalesce(flips - settled, flips + {state}) % 2)")
        for state in (0, 1)
    )
    return (
        df.withColumn("flips", F.sum(F.col("open")[0]).over(running_window))
        .withColumn("settled", reset_offset)
        .withColumn("open", F.array(*end_states))
        .drop("flips", "settled")
    )


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return F.zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
