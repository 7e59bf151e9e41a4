from collections import defaultdict
from decimal import Decimal

import pytest

from tests.rows import make_leg, sides
from tieout.operators.sampling import draw_audit_sample


@pytest.mark.parametrize(
    ("cents", "points"),
    [
        pytest.param([25] * 8, 4, id="every point on a boundary"),
        pytest.param([1, 2], 500, id="more points than cents"),
        pytest.param(
            [10**17 - 2, 1, 1, 10**17 - 2], 1, id="cents that a double would lose"
        ),
    ],
)
def test_sampling_points_select_transactions_by_cumulative_amount(spark, cents, points):
    hits = defaultdict(list)
    for k in range(1, points + 1):
        offset = (2 * k - 1) * sum(cents) // (2 * points)
        hits[next(n for n in range(len(cents)) if offset < sum(cents[: n + 1]))].append(
            k
        )

    rows = [
        make_leg(str(n), amount=str(Decimal(value) / 100))
        for n, value in enumerate(cents)
    ]
    legs, _ = sides(spark, rows, [])
    sample = draw_audit_sample(legs, points).drop("amount")
    assert sorted(sample.collect()) == [
        (str(n), len(ks), ks[0]) for n, ks in hits.items()
    ]
