"""Parse CSV text stored in a column, mapping fields by each source file's header.

Spark's CSV source requires the same column order in all files, so parsing uses column expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    concat,
    get,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from tieout.domain import MALFORMED_FLAG
from tieout.sources.csv_syntax import CELL, LINE, QUOTED_CELL


def explode_csv(
    files: DataFrame, id_col: str, text_col: str, columns: Sequence[str]
) -> DataFrame:
    """Explode files into data rows with `id_col`, `row_no`, `columns` and the malformed flag.

    Columns are matched by exact header name, using the last occurrence of a duplicate name.
    Missing columns are null. Empty lines are skipped, and `row_no` numbers the remaining lines
    from 1, excluding the header.
    """
    lines = array_remove(regexp_extract_all(text_col, lit(LINE)), "")
    bound = bind_header(
        files.select(id_col, lines.alias("lines")), get("lines", 0), columns
    )
    # A plain posexplode would make Spark split every file again to test it for emptiness.
    rows = bound.select(
        id_col, "width", "at", posexplode_outer("lines").alias("row_no", "line")
    )
    return extract_named_cells(
        rows.filter("row_no > 0"), [id_col, col("row_no").cast("bigint")], columns
    )


def bind_header(files: DataFrame, header: Column, columns: Sequence[str]) -> DataFrame:
    """Add each file's header field count (`width`) and a struct of column indices (`at`)."""
    indices = [_last_header_index(col("header"), name).alias(name) for name in columns]
    return files.withColumn("header", _cells(header)).select(
        *files.columns, size("header").alias("width"), struct(*indices).alias("at")
    )


def extract_named_cells(
    df: DataFrame, passthrough_cols: Sequence[Column | str], columns: Sequence[str]
) -> DataFrame:
    """Parse `line` and return `passthrough_cols`, `columns` and the malformed flag.

    Requires the `width` and `at` columns added by `bind_header`.
    """
    return df.withColumn("cells", _cells(col("line"))).select(
        *passthrough_cols,
        *(get("cells", col("at")[name]).alias(name) for name in columns),
        (size("cells") != col("width")).alias(MALFORMED_FLAG),
    )


def _cells(line: Column) -> Column:
    raw_cells = regexp_extract_all(concat(lit(","), line), lit(f",({CELL})"))
    return when(line.contains('"'), transform(raw_cells, _unquote_cell)).otherwise(
        split(line, ",")
    )


def _unquote_cell(cell: Column) -> Column:
    unescaped = replace(regexp_extract(cell, QUOTED_CELL, 1), lit('""'), lit('"'))
    suffix = regexp_extract(cell, QUOTED_CELL, 2)
    return when(cell.startswith('"'), concat(unescaped, suffix)).otherwise(cell)


def _last_header_index(header: Column, name: str) -> Column:
    """Return the zero-based index of the last occurrence of `name` in the header, or null."""
    reverse_position = array_position(reverse(header), name)
    return when(reverse_position > 0, size(header) - reverse_position).cast("int")
