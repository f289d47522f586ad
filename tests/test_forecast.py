"""The revenue forecast agrees with the win chances it is built on."""

from __future__ import annotations

import pytest

from leadflow.plans import reports


def test_forecast_weighs_open_value_by_win_chance(spark, odd_dir):
    chances = {r.stage: r.win_probability for r in reports.stage_absorption_win_probability(spark, odd_dir).collect()}
    opens = [r for r in reports.opportunities(spark, odd_dir).collect() if r.status == "Open"]
    rows = reports.open_deal_revenue_forecast(spark, odd_dir).collect()
    assert {(r.product_line, r.stage) for r in rows} == {(o.product_line, o.final_stage) for o in opens}
    for r in rows:
        values = [o.deal_value_usd or 0.0 for o in opens if (o.product_line, o.final_stage) == (r.product_line, r.stage)]
        assert (r.open_opps, r.open_value) == (len(values), pytest.approx(sum(values)))
        chance = chances.get(r.stage)
        assert r.win_probability == chance
        assert r.expected_revenue == (None if chance is None else pytest.approx(sum(values) * chance))
