from datetime import date

import pytest
from pyspark.sql.functions import array, lit

from tests.rows import (
    make_leg,
    format_rows,
    make_raw_inputs,
    read_csv,
    make_record,
    make_transaction,
    write_data_dir,
)
from tieout import BrokenBooks, InvalidRows, reconcile, reconcile_folder

LEGS = (
    make_transaction("paid", "1500")
    + make_transaction("short", "2000")
    + make_transaction("open", "1234.5")
)
RECORDS = [
    make_record("paid", "1500"),
    make_record("short", "1999"),
    make_record("stray", "3"),
]


@pytest.mark.parametrize(
    ("legs", "records", "error", "message"),
    [
        (
            [make_leg("A", amount="x")],
            [make_record("")],
            InvalidRows,
            r"ledger rows: 1.*A-debit' \(amount\)",
        ),
        ([make_leg("A", None)] * 2, [], InvalidRows, r"ledger rows: 2.*\(side\)"),
        (
            [make_leg("A")],
            [make_record("A", status=None)],
            InvalidRows,
            r"feed rows: 1.*\(status\)",
        ),
        (
            [make_leg("A")],
            [],
            BrokenBooks,
            r"BROKEN_TRANSACTION.*'A' \(debits 10.00, credits 0.00\)",
        ),
    ],
)
def test_strict_mode_is_default_and_reports_first_failed_check(
    spark, legs, records, error, message
):
    with pytest.raises(error, match=message):
        reconcile(*make_raw_inputs(spark, LEGS + legs, RECORDS + records))


def test_result_exposes_breaks_matches_and_totals(spark):
    result = reconcile(*make_raw_inputs(spark, LEGS, RECORDS))

    assert result.checks.verdict == "ACCEPTED"
    assert format_rows(result.matched.select("txn_id")) == ["paid"]
    assert format_rows(result.breaks.select("txn_id")) == ["open", "short", "stray"]
    assert format_rows(result.summary)[-1] == "5 TOTAL 3 1238.50"
    assert format_rows(result.headline) == ["1238.50 1500.00 1 3 4"]


def test_currency_is_optional_and_extra_columns_are_ignored(spark):
    ledger, feed = make_raw_inputs(spark, LEGS, RECORDS)
    ledger = ledger.drop("currency").withColumn("note", array())
    result = reconcile(ledger, feed.withColumns({"note": lit(1), "side": lit("debit")}))
    assert format_rows(result.headline) == ["1238.50 1500.00 1 3 4"]


def test_lenient_mode_reports_invalid_rows_and_keeps_broken_transactions(spark, caplog):
    legs = [make_leg("A"), *[make_leg("A", "credit", "-10")] * 3]
    result = reconcile(
        *make_raw_inputs(spark, legs, [make_record("A"), make_record("A", date="")]),
        strict=False
    )

    assert format_rows(result.outcomes) == ["A MATCHED 10.00 10.00 1 0.00"]
    assert format_rows(result.broken_transactions) == ["A 1 10.00 0.00 10.00"]
    assert format_rows(
        result.rejected_legs.select("amount", "bad_fields", "row_count")
    ) == ["-10 amount 3"]
    assert format_rows(result.rejected_records.select("record_id", "bad_fields")) == [
        "R-A date"
    ]
    assert "left out 3 invalid ledger rows and 1 invalid feed rows" in caplog.text


def test_reconcile_folder_writes_three_reports_and_overwrites_on_rerun(spark, tmp_path):
    data_dir = write_data_dir(tmp_path / "data", LEGS, RECORDS)
    output_dir = tmp_path / "new" / "reports"
    reconcile_folder(spark, data_dir, str(output_dir), run_date=date(2026, 6, 26))

    assert [",".join(row.values()) for row in read_csv(output_dir / "breaks.csv")] == [
        "short,AMOUNT_MISMATCH,2000.00,1999.00,1,1.00",
        "stray,EXCESS_CREDIT,,3.00,1,3.00",
        "open,STUCK_UNSETTLED,1234.50,,0,1234.50",
    ]
    assert (output_dir / "summary.csv").read_text().splitlines() == [
        "break_type,count,amount",
        "AMOUNT_MISMATCH,1,1.00",
        "STUCK_UNSETTLED,1,1234.50",
        "DUPLICATE,0,0.00",
        "EXCESS_CREDIT,1,3.00",
        "TOTAL,3,1238.50",
    ]
    report = (output_dir / "audit_report.md").read_text()
    assert "2026-06-26" in report
    assert "| **At-risk amount** | **$1,238.50** | 3 of 4 |" in report
    assert "| $1,500.00 | 1 of 4 |" in report
    assert "| TOTAL | 3 | 1,238.50 |  |" in report

    data_dir = write_data_dir(
        tmp_path / "later", make_transaction("A"), [make_record("A")]
    )
    today = date.today()
    reconcile_folder(spark, data_dir, str(output_dir))

    assert read_csv(output_dir / "breaks.csv") == []
    assert (output_dir / "summary.csv").read_text().endswith("TOTAL,0,0.00\n")
    report = (output_dir / "audit_report.md").read_text()
    assert str(today) in report or str(date.today()) in report


def test_failed_validation_writes_quarantine_files_and_no_reports(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "data", [make_leg("A"), make_leg("A", "", entry_id="lost")], []
    )
    output_dir = tmp_path / "reports"
    with pytest.raises(InvalidRows):
        reconcile_folder(spark, data_dir, str(output_dir))

    assert [path.name for path in output_dir.iterdir()] == ["quarantine"]
    [rejected_leg] = read_csv(output_dir / "quarantine" / "ledger.csv")
    assert (rejected_leg["entry_id"], rejected_leg["bad_fields"]) == ("lost", "side")
    assert rejected_leg["source_file"].endswith("data/ledger.csv")
    [broken_transaction] = read_csv(
        output_dir / "quarantine" / "broken_transactions.csv"
    )
    assert broken_transaction["txn_id"] == "A"


def test_rejects_every_row_of_file_with_wrong_delimiter(spark, tmp_path):
    data_dir = write_data_dir(tmp_path / "data", LEGS, RECORDS)
    feed_path = tmp_path / "data" / "external.csv"
    feed_path.write_text(feed_path.read_text().replace(",", ";").replace("_", "."))
    with pytest.raises(InvalidRows, match="invalid feed rows: 3"):
        reconcile_folder(spark, data_dir, str(tmp_path / "reports"))
