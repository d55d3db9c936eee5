"""Each query against its reference SQL, run by DuckDB over the same tables."""

import pytest

from macroseries.plans import clean, daily, fetch_log, history, revisions, risk
from macroseries.streaming import latest

from tests.helpers import assert_same, duck

CASES = [
    (clean.latest_snapshot, clean.LATEST_SNAPSHOT_SQL, ["series_code"]),
    (clean.bronze_records, clean.BRONZE_RECORDS_SQL, ["series_code", "pos"]),
    (clean.raw_head, clean.RAW_HEAD_SQL, ["series_code", "pos"]),
    (clean.record_validation, clean.RECORD_VALIDATION_SQL, ["series_code", "pos"]),
    (clean.clean_all_series, clean.CLEAN_ALL_SERIES_SQL, ["series_code", "obs_date"]),
    (daily.daily_fx_fact, daily.DAILY_FX_FACT_SQL, ["series_code", "data_cotacao"]),
    (daily.fx_stress_days, daily.FX_STRESS_DAYS_SQL, ["series_code", "data_cotacao"]),
    (daily.fx_trend, daily.FX_TREND_SQL, ["series_code", "data_cotacao"]),
    (daily.fx_stress_breadth, daily.FX_STRESS_BREADTH_SQL, ["data_cotacao"]),
    (daily.fx_band_counts, daily.FX_BAND_COUNTS_SQL, ["series_code", "ano"]),
    (daily.fx_moving_averages_full, daily.FX_MOVING_AVERAGES_FULL_SQL, ["series_code", "obs_date"]),
    (daily.fx_long_gaps, daily.FX_LONG_GAPS_SQL, ["series_code", "obs_date"]),
    (daily.fx_gap_count, daily.FX_GAP_COUNT_SQL, ["series_code"]),
    (daily.fx_top_gaps, daily.FX_TOP_GAPS_SQL, ["series_code", "gap_rank"]),
    (daily.fx_monthly_summary, daily.FX_MONTHLY_SUMMARY_SQL, ["series_code", "data_referencia"]),
    (daily.fx_monthly_tail, daily.FX_MONTHLY_TAIL_SQL, ["series_code", "months_back"]),
    (daily.latest_fx_month_range, daily.LATEST_FX_MONTH_RANGE_SQL, ["series_code"]),
    (daily.fx_volatility_regimes, daily.FX_VOLATILITY_REGIMES_SQL, ["series_code", "regime_start"]),
]


@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, sf01, query, sql, keys):
    assert_same(query(spark, sf01), duck(sf01), sql, keys)


HISTORY_CASES = [
    (history.release_history, history.RELEASE_HISTORY_SQL, ["series_code", "obs_date"]),
    (history.silver_history, history.SILVER_HISTORY_SQL, ["series_code", "obs_date", "valid_from"]),
    (fetch_log.landing_trace, fetch_log.LANDING_TRACE_SQL, ["version_id", "attempt_id"]),
    (risk.policy_decision_fx_response, risk.POLICY_DECISION_FX_RESPONSE_SQL, ["rate_series", "fx_series", "decision_date"]),
    (risk.fx_value_at_risk, risk.FX_VALUE_AT_RISK_SQL, ["series_code", "obs_date"]),
    (revisions.snapshot_revisions, revisions.SNAPSHOT_REVISIONS_SQL, ["series_code", "obs_date"]),
]


@pytest.mark.parametrize("query,sql,keys", HISTORY_CASES, ids=[c[0].__name__ for c in HISTORY_CASES])
def test_history_matches_reference_sql(spark, sf01, query, sql, keys):
    assert_same(query(spark, sf01), duck(sf01), sql, keys)
