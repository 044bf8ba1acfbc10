"""Text report formatting for band totals."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_list,
    concat,
    inline,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from review_aspects.functions.bands import HIGH, LOW, MIDDLE
from review_aspects.functions.constants import typed_literal


class Section(NamedTuple):
    """The report section for one band: a header, then ``<label><separator><total>`` per aspect."""

    band: str
    header: str
    separator: str


_HORIZONTAL_RULE = "-" * 35

# The irregular headers and spacing are intentional: they match the established report formats.
LAYOUTS = {
    "file": (
        Section(HIGH, "high score movie", "    "),
        Section(MIDDLE, "middle score movie", "   "),
        Section(LOW, "-low score movie", ""),
    ),
    "console": (
        Section(HIGH, f"highScore movies' focus: {_HORIZONTAL_RULE}", "  :   "),
        Section(MIDDLE, f"middle Score movies' focus: {_HORIZONTAL_RULE}", "  :   "),
        Section(LOW, f"low Score movies' focus: {_HORIZONTAL_RULE}", "  :   "),
    ),
}
DEFAULT_LAYOUT = "file"


def format_report(totals: DataFrame, *layouts: str) -> DataFrame:
    """Format totals as ``layout, line_no, line``. Requires a labelled row per band and aspect."""
    band_totals = totals.groupBy("band").agg(
        sort_array(collect_list(struct("aspect_id", "label", "mentions"))).alias(
            "totals"
        )
    )
    sections = band_totals.select(
        "*", inline(_build_section_map(layouts or (DEFAULT_LAYOUT,))[col("band")])
    )
    body = transform("totals", lambda row: concat(row.label, "separator", row.mentions))
    lines = sections.select("*", posexplode(array_prepend(body, col("header"))))
    line_no = col("section_no") * (size("totals") + 1) + col("pos") + 1
    return lines.select("layout", line_no.alias("line_no"), col("col").alias("line"))


def _build_section_map(layouts: tuple[str, ...]) -> Column:
    """Build a map literal from each band to its section in each layout."""
    sections_by_band: dict[str, list[dict]] = {}
    for layout in layouts:
        if layout not in LAYOUTS:
            raise ValueError(
                f"unknown layout {layout!r}; expected one of {sorted(LAYOUTS)}"
            )
        for section_no, section in enumerate(LAYOUTS[layout]):
            section_record = {
                "layout": layout,
                "section_no": section_no,
                **section._asdict(),
            }
            sections_by_band.setdefault(section.band, []).append(section_record)
    section_schema = "layout string, section_no int, header string, separator string"
    return typed_literal(
        sections_by_band, f"map<string, array<struct<{section_schema}>>>"
    )
