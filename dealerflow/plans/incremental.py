"""Gold analyses split into a mergeable aggregate and a finishing step.

The aggregate uses only counts, sums, minima and maxima, so Structured
Streaming can keep it in its state store and merge every micro-batch into it;
the finishing step (percentages, windowed means, ranking, labels) runs on the
small aggregate after each batch.  Each batch analysis is defined as
``finish(partial(silver))``, so a maintained table equals the batch result.
Daily model prices keep one state row per model and listing day, so their
state grows with the calendar; the others are bounded by their key domains.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dealerflow.plans import analyses, reports


@dataclass(frozen=True)
class GoldSpec:
    """A gold table as a mergeable aggregate plus a finishing step."""

    name: str
    partial: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]

    def run(self, silver: DataFrame) -> DataFrame:
        return self.finish(self.partial(silver))


def _spec(name: str) -> GoldSpec:
    return GoldSpec(name, getattr(analyses, f"{name}_partial"), getattr(analyses, f"{name}_finish"))


# Every gold analysis, by name.
SPECS = {name: _spec(name) for name in [
    "popular_models", "consumption_by_power", "daily_model_price", "monthly_fuel_mix",
    "damage_by_size", "price_histogram", "market_days_by_owners", "color_impact",
    "body_types_by_city", "model_year_profile"]}

# Price ranges by model and model year; the state holds one sketch for each.
PRICE_BANDS = GoldSpec("price_bands", reports.price_bands, lambda bands: bands)
