from datetime import datetime

import pytest

from tests.rows import make_timestamp, format_rows, make_record, table
from tieout.operators.bank_links import find_outages, find_sequence_gaps


@pytest.fixture
def zone_with_daylight_saving(spark):
    config_key = "spark.sql.session.timeZone"
    original_timezone = spark.conf.get(config_key)
    spark.conf.set(config_key, "America/Los_Angeles")
    yield
    spark.conf.set(config_key, original_timezone)


def test_finds_sequence_gaps_within_and_across_bitmap_words(spark):
    sequence_numbers = [*range(3, 63), *range(65, 128), 128, 128, 130, 1000]
    rows = [
        make_record("A", "invalid", record_id=f"BK-{number:05d}")
        for number in sequence_numbers
    ]
    rows += [
        make_record("A", record_id=malformed_id)
        for malformed_id in ("bk-500", "BK-500 ", "BK--500", None)
    ]
    gaps_df = find_sequence_gaps(table(spark, "bank_records", rows))
    assert sorted(gaps_df.collect()) == [
        ("BK", 63, 64, 2),
        ("BK", 129, 129, 1),
        ("BK", 131, 999, 869),
    ]


def test_outage_duration_is_independent_of_session_timezone(
    spark, zone_with_daylight_saving
):
    dst_gap_time = datetime(2026, 3, 8, 2, 30)
    arrivals = {
        "A-1": make_timestamp(64),
        "A-2": make_timestamp(65),
        "A-3": make_timestamp(66, 3),
        "A-4": dst_gap_time,
        "B-1": make_timestamp(65),
    }
    rows = [
        make_record("K", record_id=record_id, received_at=timestamp)
        for record_id, timestamp in arrivals.items()
    ]
    assert format_rows(find_outages(table(spark, "bank_records", rows))) == [
        "A 2026-03-05 12:00:00 2026-03-06 12:00:00 24",
        "B 2026-03-06 12:00:00 - 38",
    ]
