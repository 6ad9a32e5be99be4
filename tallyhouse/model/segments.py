"""Rules for segmenting customers into VIP, Regular and NEW."""

from dataclasses import dataclass

from pyspark.sql import Column

from tallyhouse.functions.labels import case_when


@dataclass(frozen=True)
class SegmentRule:
    """Lifespan and spend thresholds for customer segmentation.

    VIP customers have a lifespan of at least ``months`` and spend more than ``spending``. Regular
    customers spend at most ``spending`` and, in existing reports, have a lifespan of at most
    ``months``. The business definition requires at least ``months`` instead; set
    ``regulars_are_long_standing`` to use it. All other customers are NEW.
    """

    months: int = 12
    spending: int = 5000
    regulars_are_long_standing: bool = False

    def segment(self, lifespan: Column, total_spend: Column) -> Column:
        """Return the segment for a lifespan in months and total spend, or NEW if either is null."""
        meets_min_lifespan = lifespan >= self.months
        has_regular_lifespan = (
            meets_min_lifespan
            if self.regulars_are_long_standing
            else lifespan <= self.months
        )
        return case_when(
            [
                (meets_min_lifespan & (total_spend > self.spending), "VIP"),
                (has_regular_lifespan & (total_spend <= self.spending), "Regular"),
            ],
            "NEW",
        )


REPORTED_RULE = SegmentRule()
DOCUMENTED_RULE = SegmentRule(regulars_are_long_standing=True)
