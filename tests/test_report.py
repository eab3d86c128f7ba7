"""The completeness report: long lines, cell status, column order, sort rank and wide form."""

from __future__ import annotations

from kitpulse.operators import report
from kitpulse.plans.study import Study


def test_report_forms_agree(spark, small_dir):
    s = Study.load(spark, small_dir)
    lines = s.lines.collect()
    cells = s.cell_status.collect()
    dates = sorted({d for line in lines for d in line["present_dates"]})
    assert len(cells) == len(lines) * len(dates)
    present = {(c["participant_id"], c["sensor_type"], c["device_id"], c["returned_at"], c["date"]) for c in cells if c["status"] == "present"}
    expected = {(ln["participant_id"], ln["sensor_type"], ln["device_id"], ln["returned_at"], d) for ln in lines for d in ln["present_dates"]}
    assert present == expected
    columns = [r["column_name"] for r in report.coverage_overview_columns(s.lines).orderBy("position").collect()]
    assert columns == report.WIDE_FIXED_COLUMNS + [d.isoformat() for d in dates]
    wide = report.coverage_overview_wide(s.lines)
    assert wide.columns == columns and wide.count() == len(lines)


def test_sort_rank_is_a_dense_rank(spark, small_dir):
    s = Study.load(spark, small_dir)
    ranks = report.overview_sort_rank(s.lines).collect()

    def key(r):
        return tuple((v is None, v) for v in (r["participant_id"], r["sensor_type"], r["device_id"], r["returned_at"]))

    distinct = sorted({key(r) for r in ranks})
    expected = {k: i + 1 for i, k in enumerate(distinct)}
    assert all(r["line_rank"] == expected[key(r)] for r in ranks)
    assert len(ranks) == s.lines.count()
