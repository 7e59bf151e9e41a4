"""CSV readers and writers that preserve text: nothing is trimmed and backslashes are literal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tieout.domain import FEED, LEDGER, MALFORMED_FLAG, SOURCE_FILE
from tieout.scale.lookups import LookupTable
from tieout.session import run_concurrently
from tieout.sources.csv_rows import read_rows
from tieout.sources.csv_text import bind_header, extract_named_cells
from tieout.storage import exists, list_names, move, write_text

# Most readers cannot split a file with quoted line breaks across tasks, so keep output files small.
ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Entries expected in an output folder: the library's ownership marker and Spark's own files.
_OWNERSHIP_MARKER = "_written_by_tieout"
_TEMP_FOLDER = "_temporary"
_OUTPUT_PREFIXES = (
    _OWNERSHIP_MARKER,
    f".{_OWNERSHIP_MARKER}",
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    _TEMP_FOLDER,
)


def write_csv(df: DataFrame, folder: str, name: str) -> None:
    """Write CSV part files with headers to `folder/name`, overwriting previous output.

    Nulls are written as empty cells.
    """
    require_replaceable(df.sparkSession, folder, name)
    write_text(df.sparkSession, _sibling_marker_path(folder, name), "")
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    writer.csv(f"{folder}/{name}", mode="overwrite", header=True)
    move(
        df.sparkSession,
        _sibling_marker_path(folder, name),
        f"{folder}/{name}/{_OWNERSHIP_MARKER}",
    )


def require_replaceable(spark: SparkSession, folder: str, *names: str) -> None:
    """Raise `FileExistsError` if a target path contains anything that `write_csv` did not write.

    This prevents a job from overwriting user data, such as a real ledger exported to that path.
    """
    for name in names:
        entries = list_names(spark, f"{folder}/{name}")
        has_marker = _OWNERSHIP_MARKER in entries or exists(
            spark, _sibling_marker_path(folder, name)
        )
        is_own_output = has_marker and all(
            entry.startswith(_OUTPUT_PREFIXES) for entry in entries
        )
        if not is_own_output and entries not in ([], [_TEMP_FOLDER]):
            raise FileExistsError(
                f"will not replace {folder}/{name}: no earlier run wrote it"
            )


def _sibling_marker_path(folder: str, name: str) -> str:
    """Return the marker's temporary path, which survives both the overwrite and an aborted write."""
    return f"{folder}/{_OWNERSHIP_MARKER}.{name}"


def read_written_csv(
    spark: SparkSession, folder: str, name: str, schema: str
) -> DataFrame:
    """Read the output of `write_csv`, failing on any schema mismatch."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, lineSep="\n")
    return reader.csv(
        f"{folder}/{name}", schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def read_raw_csv(
    spark: SparkSession, path: str | list[str], columns: Sequence[str]
) -> DataFrame:
    """Read the given columns of a CSV file or folder as strings, resolving them by header name.

    Each file uses its own header. Missing columns are null, extra columns are ignored, and the last
    of any duplicate names is used. LF and CRLF line endings may be mixed, and quoted text is
    preserved exactly. The result also has `source_file` and the `ragged` flag. The files are
    scanned once, in parallel, and actions on the result do not rescan them.
    """
    headers_df, rows_df = read_rows(spark, path)
    header_lookup = LookupTable(
        bind_header(headers_df, headers_df["line"], columns).drop("line"), SOURCE_FILE
    )
    parsed_df = extract_named_cells(
        header_lookup.attach(rows_df), [SOURCE_FILE], columns
    )
    return parsed_df.select(*columns, SOURCE_FILE, MALFORMED_FLAG)


def read_ledger_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a data folder's `ledger.csv` as raw strings for validation."""
    return read_raw_csv(spark, f"{folder}/{LEDGER.file_name}", LEDGER.columns)


def read_feed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The cells of a data folder's `external.csv`, ready for validation."""
    return read_raw_csv(spark, f"{folder}/{FEED.file_name}", FEED.columns)


def read_data_folder(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read a data folder's raw ledger and feed concurrently and return them in that order."""
    return run_concurrently(
        spark,
        lambda: read_ledger_csv(spark, folder),
        lambda: read_feed_csv(spark, folder),
    )


def write_ledger_csv(legs: DataFrame, folder: str) -> None:
    """Write a data folder's `ledger.csv`: seven columns in their fixed order, with ISO dates."""
    write_csv(legs.select(*LEDGER.columns), folder, LEDGER.file_name)


def write_feed_csv(records: DataFrame, folder: str) -> None:
    """Write a data folder's `external.csv`: six columns in their fixed order, with ISO dates."""
    write_csv(records.select(*FEED.columns), folder, FEED.file_name)


def write_data_folder(legs: DataFrame, records: DataFrame, folder: str) -> None:
    """Write the ledger and feed to a data folder that the file job can read."""
    run_concurrently(
        legs.sparkSession,
        lambda: write_ledger_csv(legs, folder),
        lambda: write_feed_csv(records, folder),
    )
