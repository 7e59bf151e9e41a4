"""Read CSV records, including multiline records, in a single scan with Spark's text source.

Files are split across tasks regardless of their content, and most lines are complete records. Only
a line containing a quote can open or close a multiline field. Window functions over those lines,
first within each split and then across each file's splits, determine the record boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    explode_outer,
    first,
    inline,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tieout.domain import SOURCE_FILE
from tieout.functions.rows import min_where
from tieout.scale.lookups import LookupTable
from tieout.scratch import stage
from tieout.sources.csv_syntax import UNFINISHED_LINE

# Fail the read if a quote is still open after this many bytes, before a task runs out of memory.
MOST_ROW_BYTES = 2**28

_SPLIT_KEY = (SOURCE_FILE, "block")


def read_rows(
    spark: SparkSession, path: str | list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return file headers and non-empty data rows, both with `source_file` and `line` columns."""
    lines = stage(_lines(spark, path))
    parts_lookup = LookupTable(_parts(lines), "serial")
    sorted_lines = sort_array(collect_list(struct("block", "serial", "line")))["line"]
    lines_by_record = parts_lookup.attach(lines).groupBy(
        SOURCE_FILE, "row", "is_header"
    )
    assembled_rows = stage(
        lines_by_record.agg(concat_ws("\n", sorted_lines).alias("line"))
    )

    line = col("line")
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    headers, multiline_rows, single_line_rows = (
        df.select(SOURCE_FILE, line_without_cr.alias("line"))
        for df in (
            assembled_rows.filter("is_header"),
            assembled_rows.filter("NOT is_header"),
            parts_lookup.attach(lines.filter("filled"), "left_anti"),
        )
    )
    return headers, single_line_rows.union(multiline_rows)


def _lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read all lines, with a `serial` ID that is consecutive within the split at offset `block`.

    `opens` is true if the line ends inside quotes when it starts outside them. `depends` is true if
    starting inside quotes gives the opposite end state, so the result depends on preceding lines.
    """
    line = col("value")
    has_quote = line.contains('"')
    opens_quote = has_quote & line.rlike(UNFINISHED_LINE)
    quote_stays_open = ~has_quote | concat(lit('"'), line).rlike(UNFINISHED_LINE)
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias(SOURCE_FILE),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        line.alias("line"),
        (~line.isin("", "\r")).alias("filled"),
        opens_quote.alias("opens"),
        (opens_quote != quote_stays_open).alias("depends"),
    )


def _build_quote_markers(lines: DataFrame) -> DataFrame:
    """Return markers for lines that can change quote state, plus a no-op one before each split."""
    quote_marker = when(
        col("opens") | ~col("depends"), struct("serial", "opens", "depends")
    )
    start_marker = struct(
        (F.min("serial") - 1).alias("serial"),
        lit(False).alias("opens"),
        lit(True).alias("depends"),
    )
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        array_append(collect_list(quote_marker), start_marker).alias("marks"),
        F.max("serial").alias("last"),
        min_where("serial", col("filled")).alias("first_filled"),
        min_where("serial", col("opens")).alias("first_opening"),
    )
    return splits.select("*", inline("marks")).drop("marks")


def _accumulate_quote_state(markers: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace `opens` and `depends` with the cumulative quote state over the window."""
    opens_flag = col("opens").cast("int")
    with_counts = markers.withColumn("openings", F.sum(opens_flag).over(window))
    count_at_reset = F.max(when(~col("depends"), col("openings") - opens_flag)).over(
        window
    )
    is_open = (col("openings") - zeroifnull(count_at_reset)) % 2 == 1
    return with_counts.withColumns(
        {"opens": is_open, "depends": count_at_reset.isNull()}
    )


def _ends_inside_quotes(begun_inside: Column | bool) -> Column:
    return col("opens") != (col("depends") & begun_inside)


def _parts(lines: DataFrame) -> DataFrame:
    """Map each line ID (`serial`) in a header or multiline record to its first line ID (`row`)."""
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("serial")
    file_window = Window.partitionBy(SOURCE_FILE).orderBy("block")

    def get_latest_row_start(begun_inside: bool) -> Column:
        in_quotes = _ends_inside_quotes(begun_inside)
        starts_row = in_quotes & ~lag(in_quotes, 1, begun_inside).over(split_window)
        return F.max(when(starts_row, col("serial"))).over(split_window)

    # Whether a split starts inside quotes is not known yet, so compute both cases.
    row_starts = {
        "if_outside": get_latest_row_start(False),
        "if_inside": get_latest_row_start(True),
    }
    markers = _accumulate_quote_state(
        _build_quote_markers(lines), split_window
    ).withColumns(row_starts | {"next": lead("serial").over(split_window)})
    splits = _accumulate_quote_state(
        markers.filter("next IS NULL"), file_window
    ).withColumns(
        {
            "begun_inside": lag("opens", 1, False).over(file_window),
            "block_end": lead("block").over(file_window),
            "header": first("first_filled", ignorenulls=True).over(file_window),
        }
    )
    local_row_id = when(col("begun_inside"), col("if_inside")).otherwise(
        col("if_outside")
    )
    local_row = when(
        local_row_id.isNotNull(), struct(local_row_id.alias("row"), "block_end")
    )
    carryover_row = (
        lag(last(local_row, ignorenulls=True).over(file_window))
        .over(file_window)
        .alias("carried")
    )
    resolved_markers = markers.join(
        splits.select(*_SPLIT_KEY, "begun_inside", "header", carryover_row),
        list(_SPLIT_KEY),
    )

    exceeds_size_limit = col("block") - col("carried.block_end") > MOST_ROW_BYTES
    unclosed_quote_error = raise_error(
        concat(lit("a quote is never closed in "), SOURCE_FILE)
    )
    row_id = coalesce(
        local_row_id,
        when(exceeds_size_limit, unclosed_quote_error).otherwise(col("carried.row")),
    )
    range_start = when(local_row_id == col("serial"), local_row_id).otherwise(
        col("serial") + 1
    )
    range_end = coalesce("next", "last")
    header_id = col("header")
    has_single_line_header = (header_id == col("first_filled")) & ~header_id.eqNullSafe(
        col("first_opening")
    )
    line_ranges = array(
        when(
            _ends_inside_quotes(col("begun_inside")) & (range_start <= range_end),
            array(row_id, range_start, range_end),
        ),
        when(
            col("next").isNull() & has_single_line_header,
            array(header_id, header_id, header_id),
        ),
    )
    line_range = col("stretch")
    return resolved_markers.select(
        "header", explode_outer(line_ranges).alias("stretch")
    ).select(
        explode(sequence(line_range[1], line_range[2])).alias("serial"),
        line_range[0].alias("row"),
        (line_range[0] == header_id).alias("is_header"),
    )
