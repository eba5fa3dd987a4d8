"""Link, label and snippet builders used when serving the catalog."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dashgov.schemas import POWER_BI_BASE, QLIK_BASE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def app_link(platform: Column | str, workspace_id: Column | str, app_id: Column | str,
             power_bi_base: str = POWER_BI_BASE, other_base: str = QLIK_BASE) -> Column:
    """Report URL: Power BI reports live under their workspace; every other platform under the app.

    ``concat`` (not ``concat_ws``) so that a NULL part makes the whole link NULL.
    """
    p, w, a = _col(platform), _col(workspace_id), _col(app_id)
    pbi = F.concat(F.lit(power_bi_base + "/groups/"), w, F.lit("/reports/"), a)
    other = F.concat(F.lit(other_base + "/sense/app/"), a)
    return F.when(p.eqNullSafe(F.lit("Power BI")), pbi).otherwise(other)


def pinned_label(platform: Column | str, app_name: Column | str) -> Column:
    """Platform-marked label of a pinned dashboard; a NULL name gives the marker alone."""
    marker = F.when(_col(platform).eqNullSafe(F.lit("Power BI")), F.lit("\U0001F4CA")).otherwise(
        F.lit("\U0001F4C8"))
    return F.concat_ws(" ", marker, _col(app_name))


def apply_visual_height(iframe_code: Column | str, height_px: Column | str) -> Column:
    """Write the stored pixel height into every exact ``height:100%`` of a snippet."""
    return F.replace(_col(iframe_code), F.lit("height:100%"),
                     F.format_string("height:%dpx", _col(height_px)))
