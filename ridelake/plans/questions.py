"""The lake's questions, asked of its curated table by name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridelake.operators import reports
from ridelake.plans.lake import Lake, parse_month

QUESTIONS = {
    "preview_partition": reports.preview_partition,
    "avg_total_by_month": lambda rides, month: reports.avg_total_by_month(rides),
    "avg_passengers_by_hour": reports.avg_passengers_by_hour,
}


def ask(lake: Lake, question: str, month: int | str = 202305) -> DataFrame:
    """Answer one of the lake's questions; ``month`` matters to those about a month."""
    return QUESTIONS[question](lake.curated(), parse_month(month))
