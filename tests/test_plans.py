"""Plan checks: no nested-loop or cartesian joins, Python only where intended, filters reach the scan."""

import pytest

from tickframe.plans import catalog, curation
from tickframe.sources.tables import read_table

# Jobs whose plans legitimately evaluate Python: NFKC text normalization and the pairwise sums of returns.
PYTHON_ALLOWED = {"headline_near_duplicates", "syndicated_stories", "return_correlation"}
READ_ONLY = [
    "trade_summaries_7min", "news_trade_windows", "multi_window_reactions", "event_trades", "stale_reactions",
    "company_events", "daily_trades", "daily_news", "daily_counts", "screen_company_days", "top_movers_daily",
    "top_news_reactions", "news_only_days", "trades_per_symbol", "bar_returns", "rolling_volatility",
    "abnormal_bars", "trading_sessions", "bad_ticks", "conditions_breakdown", "asof_price_at_publication",
    "price_path_after_news", "category_reactions", "source_reactions", "news_bursts", "syndicated_stories",
    "headline_near_duplicates", "intraday_volume_profile", "missing_bars", "return_correlation",
    "trade_frame_decode", "trade_rejects", "trade_dedup", "ingest_counts", "tracked_symbol_trades",
    "frame_replay_report", "conflicting_trade_copies", "news_explode", "news_fetch_range", "news_dedup",
    "news_rejects", "news_normalize", "article_revisions", "feed_duplicate_rate", "news_ingest_counts",
    "pending_news", "orphan_reactions", "quality_report", "ingestion_health", "missing_symbols",
    "ingestion_gaps", "late_trades_missed", "ingest_latency_quantiles", "trade_size_quantiles",
    "news_freshness", "stale_bars", "history_reconciliation", "overnight_gaps", "news_backtest",
    "news_volume_surprise", "market_adjusted_reactions", "news_spillover",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_shape(spark, small_dir, name):
    plan = plan_text(catalog.JOBS[name](spark, small_dir))
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    if name not in PYTHON_ALLOWED:
        assert "EvalPython" not in plan and "InPandas" not in plan and "PythonUDF" not in plan


def test_incremental_scans_are_bounded(spark, small_dir):
    trades = read_table(spark, small_dir, "trade_ticks")
    plan = plan_text(curation.recent_bars(trades, curation.DEFAULT_AS_OF))
    assert "GreaterThanOrEqual(trade_timestamp" in plan


@pytest.mark.parametrize("name", ["trade_dedup", "trade_rejects", "ingest_counts", "news_explode", "news_normalize"])
def test_payloads_are_parsed_once_per_scan(spark, small_dir, name):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    plan = catalog.JOBS[name](spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    scans = plan.count("Relation [frame_seq") + plan.count("Relation [response_id")
    assert scans and plan.count("parseJson") == scans
