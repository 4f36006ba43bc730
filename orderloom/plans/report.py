"""Report job: rank the standard reports on the master table and format them as plain text."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from orderloom.plans.publish import read_stored_master
from orderloom.reports.orders import ranked_sections
from orderloom.sources.literals import literal_table

# Each section's title and the metric columns shown next to the order count.
_SECTIONS = {
    "status": ("Orders by status", ()),
    "payment": ("Orders by main payment type", ()),
    "score": ("Mean review score by status", ("avg_score",)),
    "state": ("Customer states with the most orders", ("avg_lat", "avg_lng")),
    "late": ("Late deliveries", ("late_pct",)),
}


class MasterReport(NamedTuple):
    """The report as a DataFrame keyed by `section` and `place`, and as formatted text."""

    rows: DataFrame
    text: str


def run_report(spark: SparkSession, master_path: str) -> MasterReport:
    """Build the report from the stored master table only. The result has at most 71 rows."""
    sections = ranked_sections(read_stored_master(spark, master_path))
    rows = sorted(sections.collect(), key=lambda row: row.place)
    formatted_sections = [
        _format_section(
            title, metric_columns, [row for row in rows if row.section == name]
        )
        for name, (title, metric_columns) in _SECTIONS.items()
    ]
    return MasterReport(
        literal_table(spark, rows, sections.schema), "\n\n".join(formatted_sections)
    )


def _format_section(
    title: str, metric_columns: tuple[str, ...], rows: list[Row]
) -> str:
    lines = [title]
    for row in rows:
        label = "(none)" if row.label is None else row.label
        formatted_metrics = [
            f"{name} {row[name]:.6g}"
            for name in metric_columns
            if row[name] is not None
        ]
        lines.append(
            "  ".join(
                [f"{row.place:3}. {label:16}{row.orders:12,}", *formatted_metrics]
            )
        )
    return "\n".join(lines)
