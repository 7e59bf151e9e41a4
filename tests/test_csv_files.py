import csv
from collections import Counter
from pathlib import Path
from random import Random

import pytest

from tests.awkward import EDGE_CASE_TEXTS
from tests.rows import (
    make_dataframe,
    format_rows,
    read_csv,
    count_rows_per_partition,
    write_csv_file,
)
from tieout.session import default_settings
from tieout.sources import csv_files, csv_rows
from tieout.sources.csv_files import read_raw_csv, read_written_csv, write_csv

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "1k"}


@pytest.fixture
def read(spark, tmp_path):
    """Return a function that writes text to a CSV file and reads back columns a and b."""

    def read_csv_text(text):
        path = tmp_path / "file.csv"
        path.write_bytes(text.encode())
        return read_raw_csv(spark, str(path), ["a", "b"]).drop("source_file")

    return read_csv_text


def test_round_trip_preserves_edge_case_text(spark, tmp_path):
    rows = sorted(
        (left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS
    )
    write_csv(make_dataframe(spark, "a string, b string", rows), str(tmp_path), "odd")

    assert sorted(tuple(row.values()) for row in read_csv(tmp_path / "odd")) == rows
    typed_df = read_written_csv(spark, str(tmp_path), "odd", "a string, b string")
    assert sorted(typed_df.collect()) == rows
    raw_df = read_raw_csv(spark, str(tmp_path / "odd"), ["a", "b"])
    assert sorted(raw_df.select("a", "b").collect()) == rows


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("b,note,a\n2,x,1\n", ["1 2 False"]),
        ("a\n1", ["1 - False"]),
        ("a,b,a\n0,2,1\n", ["1 2 False"]),
        ("a,A,,B\n1,x,y,z\n", ["1 - False"]),
        ('\r\n"a","b"\r\n\r\n"1","2"\r\n', ["1 2 False"]),
        ("a,b\n1,2\r\n3,4\n", ["1 2 False", "3 4 False"]),
        ("\ufeffa,b\n1,2\n", ["1 2 False"]),
        ("a,b\n1\n1,2,3\n", ["1 - True", "1 2 True"]),
        ("a,b\na,b\n", ["a b False"]),
        ('a,b\n5" nail,2\n3,4\n', ["3 4 False", '5" nail 2 False']),
        ("a,b\n", []),
        ("", []),
    ],
)
def test_columns_resolve_by_exact_header_name(read, text, expected):
    assert format_rows(read(text)) == expected


def test_ragged_row_is_detected_when_data_columns_are_pruned(read):
    assert read("a,b,note\n1,2\n1,2,3\n").filter("ragged").count() == 1


def generate_random_csv(rng):
    """Generate CSV text with randomly placed quotes, commas and line endings."""
    header = rng.choice(["a,b\n", "b,a\r\n", '"a",b,"x\ny"\r\n'])
    body = rng.choices(
        ['"', '"', '""', ",", ",", "\n", "\r\n", "x", " "], k=rng.randint(0, 80)
    )
    return header + "".join(body) + "."


@pytest.mark.parametrize("split_size", ["24", "128m"])
def test_parsing_matches_stdlib_csv_at_any_split_size(spark, tmp_path, split_size):
    rng = Random(0)
    texts = [
        'a,b\r\n"A\r\nB",1\r\n',
        'a,b\n"A\r\nB",1\n',
        'a,b\n"A\nB",settled\r\nC,settled\r\n',
        'a,b\r\n"A\nB",1\nC,2\r\n',
        'a,b\n"C"x,"D" \n"A\nB",\n',
        'b,a\n1,"A\nB\rC"\n',
        *(generate_random_csv(rng) for _ in range(30)),
    ]
    expected = Counter()
    for i, text in enumerate(texts):
        path = tmp_path / f"{i}.csv"
        path.write_bytes(text.encode())
        with path.open(newline="") as file:
            for row in csv.DictReader(file):
                expected[
                    row["a"], row["b"], path.name, None in [*row, *row.values()]
                ] += 1

    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        actual_rows = read_raw_csv(spark, str(tmp_path), ["a", "b"]).collect()
    assert (
        Counter((a, b, Path(file).name, ragged) for a, b, file, ragged in actual_rows)
        == expected
    )


def test_files_are_not_reread_after_line_scan(read, tmp_path):
    df = read("a,b\n1,2\n")
    (tmp_path / "file.csv").write_text("")
    assert format_rows(df) == ["1 2 False"]


def test_unclosed_quote_exceeding_row_size_limit_raises(spark, read, monkeypatch):
    monkeypatch.setattr(csv_rows, "MOST_ROW_BYTES", 3000)
    with default_settings(spark, SMALL_SPLITS_CONF):
        assert read('a,b\n1,"two\nlines"\n' + "1,2\n" * 2000).count() == 2001
        with pytest.raises(Exception, match="a quote is never closed in .*file.csv"):
            read('a,b\n1,"open\n' + "1,2\n" * 2000)


def test_large_file_is_split_across_partitions(spark, read):
    with default_settings(spark, SMALL_SPLITS_CONF):
        df = read("a,b\r\n" + '"x,""y""",5" nail\r\n' * 300)
        assert df.rdd.getNumPartitions() > 4
        assert df.collect() == [('x,"y"', '5" nail', False)] * 300


def test_large_files_with_multiline_fields_are_split_across_partitions(spark, tmp_path):
    texts = [text for text in EDGE_CASE_TEXTS if len(text) < 100] + [
        "\n\n",
        '"\n"',
        "tall\n" * 900,
    ]
    rows = [{"a": left, "b": right} for left in texts for right in texts[:-1]]
    write_csv_file(tmp_path / "one.csv", ["a", "b"], rows)
    write_csv_file(tmp_path / "two.csv", ["b", "a"], rows[::-1])
    (tmp_path / "three.csv").write_text('\ufeff\n"odd\nname",a,b\n\nshort\nx,"open\n')

    with default_settings(spark, SMALL_SPLITS_CONF):
        df = read_raw_csv(spark, str(tmp_path), ["a", "b"]).drop("source_file")
        expected = [(row["a"], row["b"], False) for row in rows] * 2
        assert Counter(df.collect()) == Counter(
            [*expected, (None, None, True), ("open", None, True)]
        )
        assert max(count_rows_per_partition(df)) < len(rows)


def test_unescaped_quote_does_not_cause_split_inside_multiline_field(spark, read):
    with default_settings(spark, SMALL_SPLITS_CONF):
        df = read("a,b\n" + "1,2\n" * 3000 + '5" nail,"two\nlines"\n')
        assert df.collect() == [("1", "2", False)] * 3000 + [
            ('5" nail', "two\nlines", False)
        ]


@pytest.mark.parametrize(
    "theirs", ["out.csv", "out.csv/notes.txt", "out.csv/part-00000.csv"]
)
def test_write_does_not_overwrite_unmanaged_files(spark, tmp_path, theirs):
    unmanaged_file = tmp_path / theirs
    unmanaged_file.parent.mkdir(exist_ok=True)
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path), "out.csv")
    assert unmanaged_file.read_text() == "keep"


def test_write_overwrites_partial_or_complete_output_unless_file_was_added(
    spark, tmp_path
):
    (tmp_path / "out.csv" / "_temporary").mkdir(parents=True)
    for row_count in (3, 1):
        write_csv(spark.range(row_count), str(tmp_path), "out.csv")

    (tmp_path / "out.csv" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(2), str(tmp_path), "out.csv")
    assert read_csv(tmp_path / "out.csv") == [{"id": "0"}]


def test_write_can_be_retried_after_post_commit_failure(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(csv_files, "move", lambda *_: 1 / 0)
        write_csv(spark.range(3), str(tmp_path), "out.csv")
    write_csv(spark.range(1), str(tmp_path), "out.csv")
    assert read_csv(tmp_path / "out.csv") == [{"id": "0"}]
    assert [path.name for path in tmp_path.iterdir()] == ["out.csv"]
