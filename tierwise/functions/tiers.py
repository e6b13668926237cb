"""The four adoption tiers and their classification rules."""

from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql.functions import col, element_at, lit, when

from tierwise.functions import ColumnOrName, as_column


class Tier(IntEnum):
    """Adoption tiers in ascending order. Values are stored in ``tier_rank`` columns."""

    FIRST_USE = 1
    OCCASIONAL = 2
    REGULAR = 3
    POWER_USER = 4

    @property
    def label(self) -> str:
        """The tier name as stored in ``adoption_tier`` columns."""
        return self.name.lower()


# Tiers with usage thresholds. Every user-feature pair qualifies for at least FIRST_USE.
EARNED_TIERS = (Tier.OCCASIONAL, Tier.REGULAR, Tier.POWER_USER)


@dataclass(frozen=True)
class TierRules:
    """Minimum use counts and distinct active weeks required for each tier.

    Week thresholds prevent a single burst of activity from counting as sustained usage. The use
    count selects a candidate tier, and a pair below that tier's week threshold falls back to
    occasional. Tiers are therefore not monotonic: with the default rules, 24 uses in 3 weeks is
    regular, while 25 uses in 3 weeks is occasional.
    """

    occasional_uses: int = 3
    regular_uses: int = 10
    regular_weeks: int = 3
    power_uses: int = 25
    power_weeks: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.occasional_uses <= self.regular_uses <= self.power_uses:
            raise ValueError(f"Use thresholds must be positive and ascending: {self}")
        if min(self.regular_weeks, self.power_weeks) < 1:
            raise ValueError(f"Week thresholds must be positive: {self}")


DEFAULT_TIER_RULES = TierRules()


def tier_rank(
    uses: ColumnOrName, weeks: ColumnOrName, rules: TierRules = DEFAULT_TIER_RULES
) -> Column:
    """Return the tier rank (1 to 4) for a use count and a number of distinct active weeks."""
    uses, weeks = as_column(uses), as_column(weeks)

    def apply_week_threshold(tier: Tier, min_weeks: int) -> Column:
        return when(weeks >= min_weeks, tier.value).otherwise(Tier.OCCASIONAL.value)

    return (
        when(
            uses >= rules.power_uses,
            apply_week_threshold(Tier.POWER_USER, rules.power_weeks),
        )
        .when(
            uses >= rules.regular_uses,
            apply_week_threshold(Tier.REGULAR, rules.regular_weeks),
        )
        .when(uses >= rules.occasional_uses, Tier.OCCASIONAL.value)
        .otherwise(Tier.FIRST_USE.value)
        .cast("long")
    )


def tier_label(rank: ColumnOrName) -> Column:
    """Return the label for a tier rank, or null if the rank is null."""
    return element_at(lit([tier.label for tier in Tier]), as_column(rank).cast("int"))


def in_tier(tier: Tier) -> Column:
    """Return whether the row's ``tier_rank`` equals ``tier``."""
    return col("tier_rank") == tier.value


def reached_tier(tier: Tier) -> Column:
    """Return whether the row's ``tier_rank`` is at least ``tier``."""
    return col("tier_rank") >= tier.value
