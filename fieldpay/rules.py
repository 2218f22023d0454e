"""Programme rules as frozen configuration objects.

The defaults are the values the incentive programme pays by today; every
operator takes a rules object so that a what-if run or a new season only
changes configuration, never code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class BonusRules:
    # Points goal per vehicle, paid with goal_bonus once reached.
    car_goal: float = 6.0
    motorcycle_goal: float = 5.0
    goal_bonus: float = 40.0
    # Paid per point above the goal; half points pay half.
    extra_per_point: float = 15.0
    # Car multiplier ladder: (upper bound of the swap ratio, multiplier), first match wins.
    car_ladder: tuple[tuple[float, float], ...] = ((0.15, 2.5), (0.30, 2.0))
    ladder_otherwise: float = 1.0
    # Service weights: a support job counts 1, a recovery 1, a half-weight recovery 0.5.
    support_group: int = 1
    recovery_group: int = 2
    half_weight_type: int = 85
    half_weight: float = 0.5
    # Service types that are probably vehicle swaps.
    probable_swap_types: tuple[int, ...] = (5, 29, 35, 36, 53)
    # Status codes: completed, cancelled, counted.
    countable_statuses: tuple[int, ...] = (3, 4, 5)
    completed_status: int = 3
    cancelled_status: int = 4
    # Night work closed before this hour belongs to the previous work date.
    night_close_cutoff_hour: int = 10
    # Speed thresholds in km/h: speeding forfeits the day (cars only), severe is reported.
    speeding_kmh: float = 96.0
    severe_kmh: float = 120.0
    # Branch service level: a ticket closed within this many minutes is on time.
    on_time_minutes: int = 90
    excluded_workers: tuple[int, ...] = field(default_factory=tuple)
    base_url: str = "https://bonus.example.com/"


@dataclass(frozen=True)
class PenaltyRules:
    # Branches run by these regional managers stay out of the penalty base.
    excluded_managers: tuple[str, ...] = ("Pilot Region",)
    # Branches planned below this headcount stay out of the penalty base.
    min_planned_headcount: int = 4
    # "final_bonus" (after speeding forfeiture) or "total_bonus" (gross).
    base: str = "final_bonus"
    # Clock grace period for the statement flags, in minutes.
    grace_minutes: int = 15

    def __post_init__(self) -> None:
        if self.base not in ("final_bonus", "total_bonus"):
            raise ValueError(f"penalty base must be final_bonus or total_bonus, not {self.base!r}")


DEFAULT_BONUS_RULES = BonusRules()
DEFAULT_PENALTY_RULES = PenaltyRules()
