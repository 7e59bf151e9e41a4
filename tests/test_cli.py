import pyarrow.parquet as pq
import pytest

from tests.rows import (
    make_arrow_table,
    make_timestamp,
    make_leg,
    format_rows,
    read_csv,
    make_record,
    make_transaction,
    write_data_dir,
    write_tables,
)
from tieout.cli import main
from tieout.plans.daily_runs import DailyRuns, StatusHistory
from tieout.plans.incremental import CurrentFeed, OutcomeTable
from tieout.sources.tables import SCHEMAS
from tieout.streaming.feed import FeedWindowMetrics


@pytest.fixture
def run(spark):
    """Return a CLI runner that uses the test session. Keyword arguments become CLI options."""

    def run_command(*args, **options):
        option_args = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return main([*map(str, args), *option_args])

    return run_command


@pytest.fixture
def tables(spark, tmp_path):
    reviews = [
        {
            "review_id": 1,
            "txn_id": "B",
            "reviewed_at": make_timestamp(3),
            "written_off": True,
        },
        {
            "review_id": 2,
            "txn_id": "C",
            "reviewed_at": make_timestamp(3),
            "written_off": False,
        },
    ]
    return write_tables(
        tmp_path / "tables",
        ledger_entries=make_transaction("A") + make_transaction("B"),
        bank_records=[
            make_record("A", received_at=make_timestamp(2)),
            make_record("C", "5000", received_at=make_timestamp(3)),
        ],
        break_reviews=reviews,
    )


def test_all_equals_data_followed_by_reconcile(run, data_dir, tmp_path, capsys):
    data_options = {
        "tables": data_dir / "sf0.001",
        "data_dir": tmp_path / "data",
        "seed": 7,
    }
    data_options["mix"] = "6:5:3:4"
    assert run("data", **data_options) == 0
    assert run("reconcile", data_dir=tmp_path / "data", out_dir=tmp_path / "apart") == 0
    assert "At-risk amount" in capsys.readouterr().out

    assert run("all", **data_options, out_dir=tmp_path / "together") == 0
    assert capsys.readouterr().out.count(" 0 missed") == 5
    separate_breaks, combined_breaks = (
        read_csv(tmp_path / out_dir / "breaks.csv") for out_dir in ("apart", "together")
    )
    assert len(separate_breaks) == 18 and separate_breaks == combined_breaks


def test_unbalanced_ledger_fails_unless_lenient(run, tmp_path, capsys):
    dir_options = {
        "data_dir": write_data_dir(tmp_path, [make_leg("A")], []),
        "out_dir": tmp_path / "out",
    }
    assert run("reconcile", **dir_options) == 1
    assert "BROKEN_TRANSACTION" in capsys.readouterr().err

    assert run("reconcile", "--lenient", **dir_options, run_date="2026-02-03") == 0
    assert "2026-02-03" in capsys.readouterr().out


@pytest.mark.parametrize("tolerance", ["-1", "NaN", "much"])
def test_invalid_tolerance_is_usage_error(run, tolerance):
    with pytest.raises(SystemExit, match="2"):
        run("reconcile", tolerance=tolerance)


@pytest.mark.parametrize("mix", ["1:2", "0:0:0:0:0", "a:b:c:d:e"])
def test_invalid_mix_is_usage_error(run, mix, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("data", tables="any", mix=mix)
    assert (
        "neither four counts nor five possible proportions" in capsys.readouterr().err
    )


def test_missing_file_error_includes_path(run, tmp_path, capsys):
    assert run("reconcile", data_dir=tmp_path, out_dir=tmp_path) == 1
    assert f"{tmp_path}/ledger.csv" in capsys.readouterr().err


def test_data_rejects_directory_containing_real_ledger(run, tables, tmp_path):
    real_data_dir = tmp_path / "real"
    real_data_dir.mkdir()
    (real_data_dir / "ledger.csv").write_text("entry_id")
    assert run("data", tables=tables, data_dir=real_data_dir) == 1
    assert [path.name for path in real_data_dir.iterdir()] == ["ledger.csv"]


def test_ingest_reports_new_file_count(run, tmp_path, capsys):
    write_data_dir(tmp_path, make_transaction("A"), [])
    for new_file_count in (1, 0):
        assert (
            run("ingest", "ledger", tmp_path / "ledger.csv", store=tmp_path / "store")
            == 0
        )
        assert f"loaded {new_file_count} new files" in capsys.readouterr().out


def test_deliveries_prints_verdict_counts(run, data_dir, tmp_path, capsys):
    assert run("deliveries", tables=data_dir / "sf0.001", out_dir=tmp_path) == 0
    assert "ACCEPTED" in capsys.readouterr().out


def test_daily_backfill_stops_at_run_date(spark, run, tables, tmp_path):
    options = {"tables": tables, "store": tmp_path, "backfill_from": "2026-01-01"}
    assert run("daily", "2026-01-02", **options) == 0
    for table_cls, name in (
        (DailyRuns, "daily_runs"),
        (StatusHistory, "status_history"),
    ):
        status_df = (
            table_cls(spark, str(tmp_path / name)).read().select("txn_id", "status")
        )
        assert format_rows(status_df) == [
            "A MATCHED",
            "A STUCK_UNSETTLED",
            "B STUCK_UNSETTLED",
        ]


def test_merge_updates_both_tables(spark, run, tables, tmp_path):
    assert run("merge", "2026-01-03", tables=tables, store=tmp_path) == 0
    assert OutcomeTable(spark, str(tmp_path / "outcomes")).read().count() == 3
    assert CurrentFeed(spark, str(tmp_path / "current_feed")).read().count() == 2


def test_stream_processes_inbox_files(spark, run, tmp_path):
    (tmp_path / "feed").mkdir()
    arrow_table = make_arrow_table(SCHEMAS["bank_records"], [make_record("A")])
    pq.write_table(arrow_table, tmp_path / "feed" / "one.parquet")
    assert run("stream", "feed-windows", inbox=tmp_path, store=tmp_path) == 0
    assert (
        FeedWindowMetrics(spark, str(tmp_path / "streams" / "feed-windows"))
        .read()
        .count()
        == 4
    )


def test_triage_requires_model_and_lists_recoverable_breaks_first(
    run, tables, tmp_path
):
    options = {"tables": tables, "store": tmp_path, "out_dir": tmp_path}
    assert run("triage", **options) == 1
    assert run("triage", "--retrain", **options) == 0
    assert [row["txn_id"] for row in read_csv(tmp_path / "worklist.csv")] == ["C", "B"]


def test_query_saves_or_shows_its_result(run, tables, tmp_path, capsys):
    assert run("query", "ledger_rollup", tables=tables, save_to=tmp_path / "saved") == 0
    assert pq.read_table(tmp_path / "saved").num_rows == 2
    assert run("query", "account_balances", tables=tables) == 0
    assert "-20.00" in capsys.readouterr().out
