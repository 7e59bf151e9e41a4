"""Subset-sum matching for one block of open items, run within a single task.

Finding a match must not require a full scan of the block, or the runtime would be quadratic.
"""

import math
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, combinations, count, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Maximum number of subsets enumerated per subset size and first item. The remaining subsets are
# searched through their reachable sums.
SUBSETS_PER_ITEM = 1000
# Reachable sums use one bit per total. A block that needs more bits is reported as incomplete.
TOTAL_BITS = 2**30
_FIRST_BITS = 2**12
# Adding an amount to a bitset of this size costs about as much as one backtracking step.
_BITS_PER_TRY = 2**14
# Candidate matches are ranked in batches of about this many items.
CANDIDATE_ITEMS = 8_000_000
_CANDIDATES_PER_STEP = 2000
_SETS_PER_STEP = 2**16

# (subsets, totals). Each subset is a row that starts with its earliest item and ends with its latest.
_SubsetArrays = tuple[np.ndarray, np.ndarray]
_CandidateFilter = Callable[[np.ndarray], np.ndarray]

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each range [start, start + count) into parallel arrays of row indices and values."""
    rows = np.repeat(np.arange(len(starts)), counts)
    return rows, (starts - np.cumsum(counts) + counts)[rows] + np.arange(len(rows))


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of non-negative keys, several times faster than NumPy's."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)) << index_bits >= 2**62:
        return np.argsort(keys, kind="stable")
    return (
        np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys)))
        & (1 << index_bits) - 1
    )


class _Items(NamedTuple):
    """The columns of a block. Only `free`, the mask of unmatched items, is mutated."""

    cents: np.ndarray
    days: np.ndarray
    times: np.ndarray
    free: np.ndarray


class _Subsets:
    """Subsets of `width` items that start at an `is_first` item and span at most `max_lag` days.

    Only the totals are stored. A subset's items are reconstructed from its index.
    """

    def __init__(
        self,
        items: _Items,
        ordered: np.ndarray,
        is_first: np.ndarray,
        width: int,
        max_lag: int,
    ) -> None:
        self._items = items
        self._ordered = ordered
        self._is_first = is_first
        self.width = width
        self._max_lag = max_lag
        self._totals = None

    def listed(self, prefilter: _CandidateFilter) -> Iterator[_SubsetArrays]:
        """Yield the subsets whose totals pass the prefilter, in ordered chunks."""
        if self._totals is None:
            self._add_up()
        for start, totals in zip(count(0, _SETS_PER_STEP), self._totals):
            if len(selected := np.flatnonzero(prefilter(totals))):
                yield self._sets(start + selected), totals[selected]

    def _add_up(self) -> None:
        is_free = self._items.free[self._ordered]
        self._ordered, starts = self._ordered[is_free], np.flatnonzero(
            self._is_first[is_free]
        )
        times = self._items.times[self._ordered]
        ends = np.searchsorted(times, times[starts] + self._max_lag, "right")
        num_later = ends - starts - 1
        num_subsets = np.ones(len(starts), np.int64)
        for k in range(self.width - 1):
            num_subsets = num_subsets * (num_later - k) // (k + 1)
        # As offsets from the window end, a short window's combinations are a suffix of a longer one's.
        offsets = combinations(range(-num_later.max(initial=0), 0), self.width - 1)
        self._choices = np.array([*offsets], np.int64).T
        self._firsts, self._ends, self._ways = starts, ends, num_subsets.cumsum()
        chunks = pairwise(
            [*range(0, num_subsets.sum(), _SETS_PER_STEP), num_subsets.sum()]
        )
        self._totals = [
            self._items.cents[self._sets(np.arange(*chunk)).T].sum(0)
            for chunk in chunks
        ]

    def _sets(self, indices: np.ndarray) -> np.ndarray:
        low, high = np.searchsorted(self._ways, indices[[0, -1]], "right")
        sizes = np.diff(np.searchsorted(indices, self._ways[low : high + 1]), prepend=0)
        windows = np.repeat(np.arange(low, high + 1), sizes)
        tails = self._ends[windows] + self._choices.take(
            indices - self._ways[windows], axis=1
        )
        return self._ordered[np.vstack([self._firsts[windows], tails])].T

    def free_count(self) -> int:
        return np.count_nonzero(self._items.free[self._ordered])

    def members(self, row: np.ndarray) -> np.ndarray:
        return row

    def are_free(self, subsets: np.ndarray) -> np.ndarray:
        return self._items.free.take(subsets.T).all(axis=0)


class _DayRangeSubsets:
    """Subsets made up of all items in a range of consecutive days.

    These are the likeliest large subsets when there are too many to enumerate. Each row stores
    only the earliest and latest item.
    """

    def __init__(
        self, items: _Items, ordered: np.ndarray, days: np.ndarray, max_lag: int
    ) -> None:
        self._items, self._ordered = items, ordered
        self._places = np.zeros(len(items.free), np.int64)
        self._places[ordered] = np.arange(len(ordered))
        times = items.times[ordered]
        bounds = np.searchsorted(
            times, np.unique(days)[:, None] + np.arange(max_lag + 2)
        )
        day, lag = np.nonzero(
            (np.diff(bounds) > 0) & (bounds[:, 1:] - bounds[:, :1] > 1)
        )
        starts = bounds[day, 0]
        ends = bounds[day, lag + 1]
        prefix_sums = np.concatenate([[0], items.cents[ordered].cumsum()])
        self._sets = ordered[np.column_stack([starts, ends - 1])]
        self._totals = prefix_sums[ends] - prefix_sums[starts]
        self.width = int((ends - starts).max())

    def listed(self, prefilter: _CandidateFilter) -> Iterator[_SubsetArrays]:
        """Yield the subsets whose totals pass the prefilter, in order."""
        selected = prefilter(self._totals)
        yield self._sets[selected], self._totals[selected]

    def members(self, row: np.ndarray) -> np.ndarray:
        return self._ordered[self._places[row[0]] : self._places[row[1]] + 1]

    def free_count(self) -> int:
        return np.count_nonzero(self._items.free[self._ordered])

    def are_free(self, subsets: np.ndarray) -> np.ndarray:
        firsts, lasts = self._places[subsets.T]
        if (lasts - firsts).sum() < len(self._ordered):
            return np.array(
                [self._items.free[self.members(row)].all() for row in subsets], bool
            )
        matched = np.flatnonzero(~self._items.free[self._ordered])
        return np.searchsorted(matched, firsts) == np.searchsorted(
            matched, lasts, "right"
        )


_SubsetFamily = _Subsets | _DayRangeSubsets


def _build_subset_families(
    items: _Items, side: np.ndarray, max_lag: int
) -> list[_SubsetFamily]:
    """Build one side's subset families, ending with day ranges if any subsets were skipped."""
    ordered, is_first = side, np.ones(len(side), bool)
    times = items.times[side]
    num_later = (
        np.searchsorted(times, times + max_lag, "right") - np.arange(len(side)) - 1
    )
    num_subsets, families, over_limit = np.ones(len(side), np.int64), [], []
    for size in count(1):
        over_limit.append(ordered[is_first & (num_subsets > SUBSETS_PER_ITEM)])
        is_first = is_first & (num_subsets > 0) & (num_subsets <= SUBSETS_PER_ITEM)
        if not is_first.any():
            break
        indices = np.arange(len(ordered))
        in_window = (
            np.maximum.accumulate(np.where(is_first, indices + num_later, -1))
            >= indices
        )
        ordered, is_first, num_later, num_subsets = (
            arr[in_window] for arr in (ordered, is_first, num_later, num_subsets)
        )
        families.append(_Subsets(items, ordered, is_first, size, max_lag))
        num_subsets = is_first * num_subsets * (num_later - size + 1) // size
    if len(days := items.times[np.concatenate(over_limit)]):
        families.append(_DayRangeSubsets(items, side, days, max_lag))
    return families


class _PaymentQueues:
    """A family's unmatched subsets, bucketed into one queue per (total, first day) cell."""

    def __init__(self, family: _SubsetFamily, days: np.ndarray, tolerance: int) -> None:
        self.family = family
        self._gaps = np.arange(-tolerance, tolerance + 1)
        chunks = [*family.listed(lambda totals: totals >= 0)]
        empty = [(np.zeros((0, 2), np.int64), days[:0])]
        subsets, totals = map(np.concatenate, zip(*chunks or empty, strict=True))
        self._day_count = int(days.max()) + 1
        self._free_count = -1
        keys = totals * self._day_count + days[subsets[:, 0]]
        order = _stable_argsort(keys)
        self.sets = subsets.take(order, axis=0)
        self._keys = keys[order]

    def drop_taken(self) -> None:
        """Drop subsets that contain matched items and rebuild the cell index."""
        if self._free_count == (free_count := self.family.free_count()):
            return
        self._free_count, is_free = free_count, self.family.are_free(self.sets)
        self.sets, self._keys = self.sets.compress(is_free, axis=0), self._keys[is_free]
        self._heads = np.flatnonzero(np.diff(self._keys, prepend=-1))
        self._bounds = np.append(self._heads, len(self._keys))
        self._ends, self._cells = self._bounds[1:], self._keys[self._heads]
        self.cell_totals = self._cells // self._day_count
        self.cell_days = (self._cells - self.cell_totals * self._day_count).astype(
            np.int64
        )
        self._seen = np.zeros(2 ** min(12 + len(self._cells).bit_length(), 21), bool)
        for delta in self._gaps.tolist():
            self._seen[self._slots(self.cell_totals + delta)] = True

    def _slots(self, totals: np.ndarray) -> np.ndarray:
        return (totals & (len(self._seen) - 1)).astype(np.int64, copy=False)

    def may_pay(self, due_totals: np.ndarray) -> np.ndarray:
        """Prefilter totals by hash lookup. False positives are possible, false negatives are not."""
        return self._seen.take(self._slots(due_totals))

    def counts(self, due_totals: np.ndarray) -> np.ndarray:
        """Count the subsets within tolerance of each total, regardless of day."""
        order = _stable_argsort(due_totals)
        counts = np.empty(len(due_totals), np.int64)
        lows = np.searchsorted(self.cell_totals, due_totals[order] + self._gaps[:1])
        highs = np.searchsorted(
            self.cell_totals, due_totals[order] + self._gaps[-1:], "right"
        )
        counts[order] = self._bounds[highs] - self._bounds[lows]
        return counts

    def cells(
        self, due_totals: np.ndarray, earliest: np.ndarray, latest: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each total's index with every cell within the tolerance and its date range."""
        min_day = self.cell_days.min()
        max_day = self.cell_days.max()
        in_range = np.flatnonzero((earliest <= max_day) & (latest >= min_day))
        order = in_range[_stable_argsort(due_totals[in_range])]
        keys = (due_totals[order] + self._gaps[:, None]) * self._day_count
        lows, highs = np.zeros((2, len(due_totals), len(self._gaps)), np.int64)
        lows[order] = np.searchsorted(self._cells, keys + earliest[order]).T
        highs[order] = np.searchsorted(
            self._cells, keys + latest[order].clip(max=max_day), "right"
        ).T
        rows, cells = _expand_ranges(lows.ravel(), (highs - lows).ravel())
        return rows // len(self._gaps), cells

    def may_serve(self, cells: np.ndarray) -> np.ndarray:
        """Return False for cells known to be exhausted, advancing their queue heads in bulk."""
        pending = np.unique(cells)
        while len(pending := pending[self._heads[pending] < self._ends[pending]]) > 8:
            pending = pending[~self.family.are_free(self.sets[self._heads[pending]])]
            self._heads[pending] += 1
        return self._heads[cells] < self._ends[cells]

    def next_in(self, cell: int) -> np.ndarray | None:
        """Dequeue the cell's first unmatched subset and return its items, or None if exhausted."""
        while (head := self._heads[cell]) < self._ends[cell]:
            is_free = self.family.are_free(
                self.sets[head : min(head + 64, self._ends[cell])]
            )
            if is_free[offset := is_free.argmax()]:
                self._heads[cell] += offset + 1
                return self.family.members(self.sets[head + offset])
            self._heads[cell] += len(is_free)
        return None


class _Amounts(NamedTuple):
    """A slice of a list of amounts sorted in ascending order."""

    cents: list[int]
    start: int
    end: int

    def up_to(self, limit: int | float) -> "_Amounts":
        """Return the slice of amounts in the range (0, `limit`]."""
        start = bisect_right(self.cents, 0, self.start, self.end)
        return _Amounts(
            self.cents, start, bisect_right(self.cents, limit, start, self.end)
        )

    def lumps(self, limit: int) -> Iterator[tuple[int, int]]:
        """Binary-split duplicates into (amount, multiple) pairs, preserving sums up to `limit`."""
        cents, index, end = self.up_to(limit)
        while index < end:
            amount = cents[index]
            start = index
            index = bisect_right(cents, cents[index], index, end)
            copies = min(index - start, limit // amount)
            multiplier = 1
            while copies > 0:
                yield amount, amount * min(multiplier, copies)
                copies = copies - multiplier
                multiplier = 2 * multiplier

    def totals(self, limit: int, reachable: int = 1) -> int:
        """Return a bitset of sums up to `limit`: a `reachable` total plus any subset of amounts."""
        full_mask = (2 << limit) - 1
        min_total = _lowest_set_bit(reachable)
        active_mask = full_mask
        for step, (amount, multiple) in enumerate(
            self.lumps(limit - min_total if reachable else 0)
        ):
            if amount + min_total >= active_mask.bit_length():
                break
            reachable |= (reachable << multiple) & active_mask
            if step % 16 == 15 and reachable.bit_length() == active_mask.bit_length():
                # Bits above the highest unreached total can no longer change.
                active_mask = (1 << (active_mask ^ reachable).bit_length()) - 1
                reachable &= active_mask
        return reachable | (full_mask ^ active_mask)


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class _SumSplitter:
    """Splits a total into a subset sum of `left` (the share) and a subset sum of `right`.

    With many amounts, a few backtracking steps find a subset or rule one out. Once backtracking has
    cost as much as computing all sums, it falls back to bitsets. Both give the same share.
    """

    def __init__(self, left: _Amounts, right: _Amounts, total: int) -> None:
        self._some = left.up_to(total)
        self._others = right.up_to(total)
        self._total = total
        size = sum(
            amounts.end - amounts.start for amounts in (self._some, self._others)
        )
        self._tries = min(size, total) * (total + _BITS_PER_TRY // 2) // _BITS_PER_TRY

    def least_share(self, min_share: int = 0) -> int:
        """Return the smallest feasible share of at least `min_share`, or -1 if there is none."""
        total = self._total
        ranges = [
            (min_share + 1, self._total),
            (min_share, min(min_share, self._total)),
        ]
        while ranges and self._tries > 0:
            low, high = ranges.pop()
            if low > high or not self._reach(self._others, total - high, total - low):
                continue
            if self._reach(self._some, low, high):
                if low == high:
                    return low
                middle = (low + high) // 2
                ranges += [(middle + 1, high), (low, middle)]
        if self._tries > 0:
            return -1
        remainders = 1 << total
        for _, multiple in self._others.lumps(total):
            remainders |= remainders >> multiple
        return _lowest_set_bit(
            self._some.totals(total) & (remainders >> min_share << min_share)
        )

    def _reach(self, amounts: _Amounts, low: int, high: int) -> bool:
        """Return whether a subset sum in [low, high] is found within the remaining step budget."""
        if low <= 0:
            return True
        cents, start, end = amounts
        stack = [(end, low, high)]
        while stack and self._tries > 0:
            self._tries -= 1
            end, low, high = stack.pop()
            if (end := bisect_right(cents, high, start, end)) == start:
                continue
            if (largest := cents[end - 1]) >= low:
                return True
            num_extra, subtotal = 0, largest
            while subtotal < low and (last := end - 1 - num_extra) > start:
                step = min(-((subtotal - low) // cents[last - 1]), last - start)
                num_extra = num_extra + step
                subtotal = subtotal + sum(cents[last - step : last])
            if subtotal < low:
                continue
            if subtotal <= high:
                return True
            self._tries -= num_extra // 64
            # A subset's largest amount must leave capacity for the extra amounts it requires.
            if (capacity := high - sum(cents[start : start + num_extra])) < largest:
                stack.append((bisect_right(cents, capacity, start, end), low, high))
            else:
                stack.append((bisect_left(cents, largest, start, end), low, high))
                stack.append((end - 1, low - largest, high - largest))
        return False


class _ItemPool:
    """Unmatched items sorted by ascending amount."""

    def __init__(self, items: np.ndarray, cents: np.ndarray) -> None:
        items = items[np.argsort(cents[items], kind="stable")]
        self._items = items.tolist()
        self.cents = cents[items].tolist()

    def amounts(self) -> _Amounts:
        return _Amounts(self.cents, 0, len(self.cents))

    def take(self, indices: list[int]) -> list[int]:
        """Remove and return the items at `indices`, which must be in ascending order."""
        removed = [self._items[index] for index in indices]
        for index in reversed(indices):
            del self._items[index], self.cents[index]
        return removed


def _find_subset_indices(amounts: _Amounts, total: int) -> list[int]:
    """Return the indices of a subset that sums to `total`, preferring large amounts."""
    if total == 0:
        return []
    cents, start, end = amounts
    if cents[last := bisect_right(cents, total, start, end) - 1] == total:
        return [last]
    while (middle := (start + end + 1) // 2) > last:
        end = middle
    lower = _Amounts(cents, start, middle)
    upper = _Amounts(cents, middle, end)
    share = _SumSplitter(lower, upper, total).least_share()
    return _find_subset_indices(lower, share) + _find_subset_indices(
        upper, total - share
    )


class _ReachableSums:
    """The sums of all subsets with at least one `required` item and any `optional` items."""

    def __init__(
        self, required: np.ndarray, optional: np.ndarray, cents: np.ndarray
    ) -> None:
        self.needed = _ItemPool(required, cents)
        self._optional = _ItemPool(optional, cents)

    def __len__(self) -> int:
        return len(self.needed.cents) + len(self._optional.cents)

    def largest_total(self, max_amount: int | float) -> int:
        """Return the sum of all amounts that do not exceed `max_amount`."""
        slices = (
            pool.amounts().up_to(max_amount) for pool in (self.needed, self._optional)
        )
        return sum(sum(cents[start:end]) for cents, start, end in slices)

    def totals(self, limit: int) -> int:
        """Return a bitset of the reachable sums up to `limit`."""
        required_sums = self.needed.amounts().totals(limit) - self._least_share()
        return self._optional.amounts().totals(limit, required_sums)

    def share(self, total: int) -> int:
        """Return the required items' minimum contribution to `total`, or -1 if it is unreachable."""
        splitter = _SumSplitter(self.needed.amounts(), self._optional.amounts(), total)
        return splitter.least_share(self._least_share())

    def take(self, total: int) -> list[int]:
        """Remove and return the items of a subset that sums to `total`."""
        share = self.share(total) if self._optional.cents else total
        required = self.needed.take(
            _find_subset_indices(self.needed.amounts(), share) or [0]
        )
        return required + self._optional.take(
            _find_subset_indices(self._optional.amounts(), total - share)
        )

    def _least_share(self) -> int:
        # The empty subset is excluded, so a zero total requires a zero-amount item.
        return min(self.needed.cents[0], 1)


class SubsetSearch:
    """Greedily matches the items of a block, preferring matches with fewer items.

    The block has the columns `is_due`, `party`, `date` and a non-negative `amount`. With
    `within_parties`, all items on one side of a match have the same party.
    """

    def __init__(
        self, block: pa.Table, max_lag: int, tolerance: int, within_parties: bool
    ) -> None:
        cents = [int(amount.scaleb(2)) for amount in block["amount"].to_pylist()]
        days = block["date"].cast(pa.int32()).to_numpy().astype(np.int64)
        self._days = days - days.min()
        # A total and a day are packed into one integer key, which must not overflow.
        fits_int64 = (sum(cents) + tolerance) * (int(self._days.max()) + 1) < 2**62
        self._cents = np.array(cents, np.int64 if fits_int64 else object)
        self._max_lag = max_lag
        self._tolerance = tolerance
        self._free = np.ones(len(block), bool)
        self._match_count = 0
        self.is_complete = True

        # Give each party a large time offset so that no window spans two parties.
        parties = block["party"].combine_chunks().dictionary_encode().indices.to_numpy()
        times = self._days + (parties.astype(np.int64) << 32) * within_parties
        self._items = _Items(self._cents, self._days, times, self._free)
        self._is_due = block["is_due"].to_numpy()

    def matches(self) -> Iterator[np.ndarray]:
        """Yield the row indices of each match. Matches are disjoint.

        Dense blocks take several passes, as removing matched items lets more subsets be enumerated.
        """
        unmatched = np.argsort(self._items.times, kind="stable").astype(np.int32)
        while True:
            unmatched = unmatched[self._free[unmatched]]
            dues, payments = (
                _build_subset_families(
                    self._items,
                    unmatched[self._is_due[unmatched] == is_due],
                    self._max_lag,
                )
                for is_due in (True, False)
            )
            self.is_complete = not any(
                isinstance(family, _DayRangeSubsets) for family in dues + payments
            )
            get_queues = cache(
                lambda family: _PaymentQueues(family, self._days, self._tolerance)
            )
            family_pairs = product(dues, payments)
            for due_family, payment_family in sorted(
                family_pairs, key=lambda pair: pair[0].width + pair[1].width
            ):
                for batch in self._batches(due_family, get_queues(payment_family)):
                    yield from self._take(due_family, batch, get_queues(payment_family))
            if self.is_complete or self._free[unmatched].all():
                return

    def remaining_matches(self) -> Iterator[np.ndarray]:
        """Yield matches of any size and any parties among the subsets that `matches` skipped."""
        if self.is_complete:
            return
        self.is_complete = True
        for day in np.unique(self._days[~self._is_due & self._free]):
            yield from self._first_paid_on(day)

    def _first_paid_on(self, day: int) -> Iterator[np.ndarray]:
        """Yield the row indices of each match whose first payment is on `day`, low totals first."""

        def find_unmatched(
            is_due: bool, min_offset: int, max_offset: int
        ) -> np.ndarray:
            in_window = (self._days >= day + min_offset) & (
                self._days <= day + max_offset
            )
            return np.flatnonzero(self._free & (self._is_due == is_due) & in_window)

        due_items = find_unmatched(True, -self._max_lag, 0)
        dues = _ReachableSums(due_items, due_items[:0], self._cents)
        payments = _ReachableSums(
            find_unmatched(False, 0, 0),
            find_unmatched(False, 1, self._max_lag),
            self._cents,
        )
        while (
            dues and payments.needed.cents and (totals := self._agreed(dues, payments))
        ):
            match = np.array(dues.take(totals[0]) + payments.take(totals[1]))
            self._free[match] = False
            yield match

    def _agreed(
        self, dues: _ReachableSums, payments: _ReachableSums
    ) -> tuple[int, int] | None:
        """Return the due and payment totals of the next match, or None if none is found."""
        sides = (dues, payments)
        upper_bound = math.inf
        limit = _FIRST_BITS
        min_total = max(side.needed.cents[0] for side in sides)
        while limit < min_total:
            limit *= 4
        while True:
            # The sum of the other side bounds every item and total in a match. Computing that
            # bound is only worthwhile once there are more totals to scan than items.
            if limit >= min(len(dues) + len(payments), TOTAL_BITS // 64) * 64:
                upper_bound = self._largest_total(sides, upper_bound)
            limit = min(limit, upper_bound, TOTAL_BITS)
            if min_total <= limit:
                if all(side.share(min_total) >= 0 for side in sides):
                    return min_total, min_total
                if totals := self._lowest_agreed(dues, payments, min_total, limit):
                    return totals
            if limit == min(upper_bound, TOTAL_BITS):
                self.is_complete &= upper_bound <= TOTAL_BITS
                return None
            limit *= 4

    def _largest_total(
        self, sides: tuple[_ReachableSums, _ReachableSums], upper_bound: int | float
    ) -> int:
        while (
            bound := min(s.largest_total(upper_bound) for s in sides) + self._tolerance
        ) < upper_bound:
            upper_bound = bound
        return upper_bound

    def _lowest_agreed(
        self, dues: _ReachableSums, payments: _ReachableSums, limit: int, max_limit: int
    ) -> tuple[int, int] | None:
        """Return the closest matching totals up to `max_limit`, breaking ties by lowest total."""
        while True:
            limit = min(2 * limit + 1, max_limit)
            payment_sums = payments.totals(limit)
            due_sums = payment_sums and dues.totals(limit)
            if due_sums & payment_sums or limit == max_limit:
                break
        for delta in sorted(range(-self._tolerance, self._tolerance + 1), key=abs):
            if overlap := due_sums & (
                payment_sums >> delta if delta >= 0 else payment_sums << -delta
            ):
                return _lowest_set_bit(overlap), _lowest_set_bit(overlap) + delta
        return None

    def _batches(
        self, dues: _SubsetFamily, payments: _PaymentQueues
    ) -> Iterator[list[_SubsetArrays]]:
        """Yield batches of unmatched due subsets within tolerance of an unmatched payment subset."""
        payments.drop_taken()
        remaining = capacity = CANDIDATE_ITEMS // (dues.width + payments.family.width)
        batch = []
        for subsets, due_totals in (
            dues.listed(payments.may_pay) if len(payments.sets) else ()
        ):
            while len(subsets) and len(payments.sets):
                counts = payments.counts(due_totals) * dues.are_free(subsets)
                subsets, due_totals, cum_counts = (
                    arr[counts > 0] for arr in (subsets, due_totals, counts.cumsum())
                )
                while len(subsets):
                    if size := max(
                        np.searchsorted(cum_counts, remaining, "right"),
                        0 if batch else 1,
                    ):
                        batch.append((subsets[:size], due_totals[:size]))
                        remaining -= cum_counts[size - 1]
                        subsets, due_totals, cum_counts = (
                            subsets[size:],
                            due_totals[size:],
                            cum_counts[size:] - cum_counts[size - 1],
                        )
                    if len(subsets):
                        prev_match_count = self._match_count
                        yield batch
                        remaining, batch = capacity, []
                        if prev_match_count != self._match_count:
                            payments.drop_taken()
                            break
            if not len(payments.sets):
                return
        if batch:
            yield batch

    def _take(
        self, dues: _SubsetFamily, batch: list[_SubsetArrays], payments: _PaymentQueues
    ) -> Iterator[np.ndarray]:
        """Yield a batch's matches, ordered by amount difference and then by date lag."""
        subsets, due_totals = map(np.concatenate, zip(*batch, strict=True))
        first_due = self._days[subsets[:, 0]]
        last_due = self._days[subsets[:, -1]]
        rows, cells = payments.cells(due_totals, last_due, first_due + self._max_lag)
        deltas = np.abs(due_totals[rows] - payments.cell_totals[cells]).astype(np.int64)
        order = np.lexsort((payments.cell_days[cells] - first_due[rows], deltas))
        for start in range(0, len(order), _CANDIDATES_PER_STEP):
            candidates = order[start : start + _CANDIDATES_PER_STEP]
            candidates = candidates[dues.are_free(subsets[rows[candidates]])]
            candidates = candidates[payments.may_serve(cells[candidates])]
            for row, cell in zip(
                subsets[rows[candidates]].tolist(),
                cells[candidates].tolist(),
                strict=True,
            ):
                due_items = dues.members(row)
                if all(map(self._free.item, due_items)):
                    if (payment_items := payments.next_in(cell)) is not None:
                        self._free[
                            match := np.concatenate([due_items, payment_items])
                        ] = False
                        self._match_count += 1
                        yield match


def search_block(
    block: pa.Table,
    max_lag: int,
    tolerance: int,
    within_parties: bool,
    exhaustive: bool,
) -> pa.Table:
    """Match a block's items, setting `match_id` to the `item` of each match's first row.

    An `exhaustive` search either leaves no possible match or sets `searched_in_full` to false on
    the unmatched rows.
    """
    block = block.sort_by("item")
    search = SubsetSearch(block, max_lag, tolerance, within_parties)
    first_rows = np.full(len(block), -1)
    for rows in chain(
        search.matches(), search.remaining_matches() if exhaustive else ()
    ):
        first_rows[rows] = rows[0]
    is_incomplete = exhaustive and not search.is_complete
    searched_in_full = block["searched_in_full"].to_numpy() & (not is_incomplete) | (
        first_rows >= 0
    )
    result_columns = {
        "match_id": block["item"].take(pa.array(first_rows, mask=first_rows < 0)),
        "searched_in_full": searched_in_full,
    }
    return pa.table({name: block[name] for name in block.column_names} | result_columns)
