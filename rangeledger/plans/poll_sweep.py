"""Compute the returns closed and cards leased by worker polls, exactly as if each poll ran alone at its own time.

A schedule has up to 63 poll times, indexed by ``moment``, each with any number of polls. Time-varying state is
encoded as a bitmask with one bit per moment: whether a queue row is visible, awaiting a result or successful, and
whether its card has an active stored lease. Results and stored leases are therefore applied once for all moments.

Only new leases create dependencies between moments, and only for 30 seconds. Moments are therefore processed by
dependency level: first those with no dependencies, then those that depend on the first level, and so on. Within a
moment, polls receive consecutive batches, assigned with a single running count.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangeledger.checkpoints import pin, checkpoint_to_parquet
from rangeledger.functions.columns import alias_columns
from rangeledger.functions.times import MICROS_PER_SECOND
from rangeledger.operators.lookups import latest_per_key, lookup_join, union_by_name
from rangeledger.operators.ordered import with_row_number, with_running_aggregates
from rangeledger.plans.activation_queue import SUCCEEDED, RESULT_MISSING
from rangeledger.plans.calls import CALL_ORDER
from rangeledger.settings import LEASE_SECONDS, SECONDS_BEFORE_COMPLETION

MAX_POLL_TIMES = 63

_LEASE_MICROS = LEASE_SECONDS * MICROS_PER_SECOND
_QUEUE_COLUMNS = ["activation_id", "card_id", "return_id", "serial", "msisdn"]


@dataclass(frozen=True)
class PollSchedule:
    """Ascending poll ``times`` in microseconds, and the number of ``polls`` at each."""

    times: Sequence[int]
    polls: Sequence[int]

    def since(self, timestamp: str, delay_micros: int = 0) -> str:
        """Build a SQL binary search for the bitmask of moments at least ``delay_micros`` after ``timestamp``."""

        def build_search_expr(low: int, high: int) -> str:
            if low == high:
                return f"{(1 << len(self.times)) - (1 << low)}L"
            mid = (low + high) // 2
            in_lower_half = (
                f"unix_micros({timestamp}) <= {self.times[mid] - delay_micros}"
            )
            return f"IF({in_lower_half}, {build_search_expr(low, mid)}, {build_search_expr(mid + 1, high)})"

        return build_search_expr(0, len(self.times))

    def each(self, df: DataFrame, mask_expr: str) -> DataFrame:
        """Explode each row into one row per ``moment`` whose bit is set in ``mask_expr``."""
        exploded = df.selectExpr(
            "*", f"explode(sequence(0, {len(self.times) - 1})) AS moment"
        )
        return exploded.where(f"getbit({mask_expr}, moment) = 1")

    def holding_at(self, moment: int) -> list[int]:
        """Return the earlier moments whose leases are still active at ``moment``."""
        return [
            earlier
            for earlier in range(moment)
            if self.times[moment] - self.times[earlier] <= _LEASE_MICROS
        ]

    def time(self) -> Column:
        """Return the timestamp of a row's ``moment``."""
        return F.timestamp_micros(_value_at_moment(self.times))

    def polls_before(self) -> Column:
        """Return the number of polls in the schedule before a row's ``moment``."""
        return _value_at_moment(accumulate(self.polls, initial=0))


def _value_at_moment(values: Iterable[int | None]) -> Column:
    return F.array(*(F.lit(value).cast("long") for value in values))[F.col("moment")]


def build_queue_timeline(
    queue: DataFrame, results: DataFrame, schedule: PollSchedule
) -> DataFrame:
    """Compute the ``waiting``, ``succeeded``, ``unflagged`` and ``leased`` bitmasks for each queue row.

    A row is visible from its start date. A result applies to all rows of its card, ahead of polls at the same time.
    """
    updates = latest_per_key(
        results.withColumn("onward", F.expr(schedule.since("call_ts"))),
        ["card_id", "onward"],
        CALL_ORDER,
    )
    updates = updates.selectExpr(
        "card_id",
        f"struct(onward, {RESULT_MISSING} AS blank, {SUCCEEDED} AS success) AS step",
    )
    updates_by_card = updates.groupBy("card_id").agg(
        *alias_columns(steps="sort_array(collect_list(step), false)")
    )
    mask_exprs = (
        f"aggregate(steps, 0L, (word, step) -> IF(step.{flag}, word | step.onward, word & ~step.onward)) AS {flag}"
        for flag in ("blank", "success")
    )
    result_masks = updates_by_card.selectExpr(
        "card_id", "steps[0].onward AS answered", *mask_exprs
    )
    joined = lookup_join(queue, result_masks, "card_id").fillna(
        0, ["answered", "blank", "success"]
    )
    delay_elapsed_mask = schedule.since(
        "start_date", SECONDS_BEFORE_COMPLETION * MICROS_PER_SECOND + 1
    )
    return joined.withColumn("seen", F.expr(schedule.since("start_date"))).selectExpr(
        *_QUEUE_COLUMNS,
        f"seen & (blank | IF({RESULT_MISSING}, ~answered, 0)) AS waiting",
        f"seen & (success | IF({SUCCEEDED}, ~answered, 0)) AS succeeded",
        f"IF(committed IS NULL, {delay_elapsed_mask}, 0) AS unflagged",
        f"IF(last_selected IS NULL, 0, seen & ~{schedule.since('last_selected', _LEASE_MICROS + 1)}) AS leased",
    )


def find_closing_moments(
    timeline: DataFrame, return_totals: DataFrame, schedule: PollSchedule
) -> DataFrame:
    """Find the first ``moment``, if any, at which each return is open and its success count equals its ``total``."""
    mask_counts = timeline.groupBy("return_id", "succeeded").agg(
        *alias_columns(rows="count(*)", unflagged="bit_or(unflagged)")
    )
    progress = schedule.each(
        mask_counts.join(return_totals, "return_id"), "succeeded | unflagged"
    )
    progress = progress.groupBy("return_id", "total", "moment").agg(
        *alias_columns(
            activated="sum(rows * getbit(succeeded, moment))",
            is_open="max(getbit(unflagged, moment)) = 1",
        )
    )
    complete = progress.where("is_open AND activated > 0 AND activated = total")
    return complete.groupBy("return_id").agg(*alias_columns(moment="min(moment)"))


def assign_leases(
    timeline: DataFrame, schedule: PollSchedule, batch_size: int
) -> DataFrame:
    """Return the leased rows with their ``moment`` and ``ticket``, the 1-based poll number within that moment."""
    eligible = pin(_find_lease_candidates(timeline))
    cutoffs = _compute_attempt_cutoffs(eligible, schedule, batch_size)
    within_cutoff = F.col("activation_id") <= _value_at_moment(
        map(cutoffs.get, range(len(schedule.times)))
    )
    candidates = checkpoint_to_parquet(
        schedule.each(eligible, "offered").where(within_cutoff).drop("offered")
    )

    leases_by_level: list[tuple[list[int], DataFrame]] = []
    for level in _group_into_dependency_levels(schedule, sorted(cutoffs)):
        available = candidates.where(F.col("moment").isin(level))
        # An earlier moment's leases are active for at most one moment per level.
        successors = {
            earlier: moment
            for moment in level
            for earlier in schedule.holding_at(moment)
        }
        if recent_leases := [
            leases
            for prior_level, leases in leases_by_level
            if successors.keys() & prior_level
        ]:
            successor_moment = _value_at_moment(
                map(successors.get, range(len(schedule.times)))
            )
            available = available.join(
                union_by_name(*recent_leases).withColumn("moment", successor_moment),
                ["moment", "card_id"],
                "left_anti",
            )
        leases_by_level.append(
            (level, pin(_assign_poll_batches(available, schedule, batch_size)))
        )
    return union_by_name(
        candidates.limit(0).withColumn("ticket", F.lit(0).cast("long")),
        *(leases for _, leases in leases_by_level),
    )


def _find_lease_candidates(timeline: DataFrame) -> DataFrame:
    """Find the rows eligible for leasing, ignoring new leases. ``offered`` is the bitmask of eligible moments.

    A card can be pending in several attempts. Leasing it in the oldest locks it in all, so only that one is eligible.
    """
    lease_masks = (
        timeline.where("leased != 0")
        .groupBy("card_id")
        .agg(*alias_columns(held="bit_or(leased)"))
    )
    pending = lookup_join(
        timeline.where("msisdn IS NOT NULL AND waiting != 0"), lease_masks, "card_id"
    )
    due = pending.selectExpr(
        *_QUEUE_COLUMNS, "waiting & ~coalesce(held, 0) AS due", "due AS older"
    )
    with_prior_masks = with_running_aggregates(
        due, ["card_id"], ["activation_id"], {"older": "bit_or"}, inclusive=False
    )
    return with_prior_masks.selectExpr(
        *_QUEUE_COLUMNS, "due & ~coalesce(older, 0) AS offered"
    ).where("offered != 0")


def _compute_attempt_cutoffs(
    candidates: DataFrame, schedule: PollSchedule, batch_size: int
) -> dict[int, int]:
    """Map each moment to the last attempt its polls could lease, assuming active leases all hold earlier rows."""
    competing_moments = (
        [*schedule.holding_at(moment), moment] for moment in range(len(schedule.times))
    )
    max_demand = _value_at_moment(
        batch_size * sum(schedule.polls[moment] for moment in group)
        for group in competing_moments
    )
    attempts = schedule.each(
        candidates.groupBy("activation_id", "offered").count(), "offered"
    )
    attempts = attempts.groupBy("moment", "activation_id").agg(
        *alias_columns(ahead="sum(count)")
    )
    offsets = with_running_aggregates(
        attempts, ["moment"], ["activation_id"], {"ahead": "sum"}, inclusive=False
    ).fillna(0, ["ahead"])
    return dict(
        offsets.where(F.col("ahead") < max_demand)
        .groupBy("moment")
        .max("activation_id")
        .collect()
    )


def _group_into_dependency_levels(
    schedule: PollSchedule, candidate_moments: Sequence[int]
) -> list[list[int]]:
    """Group the moments with candidates into levels, so each follows all moments whose leases can affect it."""
    depths: dict[int, int] = {}
    for moment in candidate_moments:
        depths[moment] = (
            max(
                (depths.get(earlier, -1) for earlier in schedule.holding_at(moment)),
                default=-1,
            )
            + 1
        )
    return [
        [moment for moment in candidate_moments if depths[moment] == depth]
        for depth in sorted(set(depths.values()))
    ]


def _assign_poll_batches(
    available: DataFrame, schedule: PollSchedule, batch_size: int
) -> DataFrame:
    """Split each moment's available rows into single-attempt batches, oldest first, and assign one batch per poll."""
    numbered = with_row_number(
        available, ["serial", "card_id"], "place", ["moment", "activation_id"]
    )
    with_batch_starts = numbered.selectExpr(
        "*", f"int((place - 1) % {int(batch_size)} = 0) AS ticket"
    )
    batched = with_running_aggregates(
        with_batch_starts, ["moment"], ["activation_id", "place"], {"ticket": "sum"}
    )
    return batched.where(F.col("ticket") <= _value_at_moment(schedule.polls)).drop(
        "place"
    )
