"""Every job of the package by name, for the command line and the tests."""

from __future__ import annotations

from tickframe.plans import curation, ingest, market, replay, streams

JOBS = {
    "trade_summaries": market.trade_summaries,
    "trade_summaries_7min": market.trade_summaries_7min,
    "news_trade_windows": market.news_trade_windows,
    "multi_window_reactions": market.multi_window_reactions,
    "event_trades": market.event_trades,
    "stale_reactions": market.stale_reactions,
    "company_events": market.company_events,
    "daily_trades": market.daily_trades,
    "daily_news": market.daily_news,
    "daily_counts": market.daily_counts,
    "screen_company_days": market.screen_company_days,
    "top_movers_daily": market.top_movers_daily,
    "top_news_reactions": market.top_news_reactions,
    "news_only_days": market.news_only_days,
    "trades_per_symbol": market.trades_per_symbol,
    "bar_returns": market.bar_returns,
    "rolling_volatility": market.rolling_volatility,
    "abnormal_bars": market.abnormal_bars,
    "trading_sessions": market.trading_sessions,
    "bad_ticks": market.bad_ticks,
    "conditions_breakdown": market.conditions_breakdown,
}

JOBS.update({
    "trade_ingest_batch": ingest.trade_ingest_batch,
    "trade_frame_decode": ingest.trade_frame_decode,
    "trade_rejects": ingest.trade_rejects,
    "trade_dedup": ingest.trade_dedup,
    "append_new_trades": ingest.append_new_trades,
    "trade_archive": ingest.trade_archive,
    "ingest_counts": ingest.ingest_counts,
    "tracked_symbol_trades": ingest.tracked_symbol_trades,
    "frame_replay_report": ingest.frame_replay_report,
    "conflicting_trade_copies": ingest.conflicting_trade_copies,
    "news_ingest_batch": ingest.news_ingest_batch,
    "news_explode": ingest.news_explode,
    "news_fetch_range": ingest.news_fetch_range,
    "news_dedup": ingest.news_dedup,
    "news_rejects": ingest.news_rejects,
    "news_normalize": ingest.news_normalize,
    "append_new_news": ingest.append_new_news,
    "news_archive": ingest.news_archive,
    "article_revisions": ingest.article_revisions,
    "feed_duplicate_rate": ingest.feed_duplicate_rate,
    "news_ingest_counts": ingest.news_ingest_counts,
})

JOBS.update({
    "refresh_trade_summaries": curation.refresh_trade_summaries,
    "refresh_news_windows": curation.refresh_news_windows,
    "refresh_company_events": curation.refresh_company_events,
    "curate_hourly": curation.curate_hourly,
    "pending_news": curation.pending_news,
    "orphan_reactions": curation.orphan_reactions,
    "quality_report": curation.quality_report,
    "ingestion_health": curation.ingestion_health,
    "missing_symbols": curation.missing_symbols,
    "ingestion_gaps": curation.ingestion_gaps,
    "late_trades_missed": curation.late_trades_missed,
    "ingest_latency_quantiles": curation.ingest_latency_quantiles,
    "trade_size_quantiles": curation.trade_size_quantiles,
    "news_freshness": curation.news_freshness,
    "stale_bars": curation.stale_bars,
    "history_reconciliation": curation.history_reconciliation,
})

JOBS.update({
    "asof_price_at_publication": market.asof_price_at_publication,
    "price_path_after_news": market.price_path_after_news,
})

JOBS.update({
    "category_reactions": market.category_reactions,
    "news_bursts": market.news_bursts,
    "syndicated_stories": market.syndicated_stories,
    "headline_near_duplicates": market.headline_near_duplicates,
    "co_mention_components": market.co_mention_components,
    "co_mention_rank": market.co_mention_rank,
})

JOBS.update({
    "intraday_volume_profile": market.intraday_volume_profile,
    "missing_bars": market.missing_bars,
    "return_correlation": market.return_correlation,
    "symbol_clusters": market.symbol_clusters,
})

JOBS.update({
    "trade_ingest_stream": streams.trade_ingest_stream,
    "news_ingest_stream": streams.news_ingest_stream,
    "stream_trade_bars": streams.stream_trade_bars,
    "stream_news_windows": streams.stream_news_windows,
    "landed_trade_bars": streams.landed_trade_bars,
    "early_trade_bars": streams.early_trade_bars,
    "early_news_reactions": streams.early_news_reactions,
    "closed_trade_bars": streams.closed_trade_bars,
    "news_price_alerts": streams.news_price_alerts,
    "live_feed_reactions": streams.live_feed_reactions,
})

JOBS["replay_rebuild"] = replay.replay_rebuild

JOBS["source_reactions"] = market.source_reactions

JOBS.update({
    "overnight_gaps": market.overnight_gaps,
    "reaction_training_set": market.reaction_training_set,
    "misfiled_articles": market.misfiled_articles,
    "news_sentiment": market.news_sentiment,
    "news_tone_returns": market.news_tone_returns,
    "news_backtest": market.news_backtest,
    "news_volume_surprise": market.news_volume_surprise,
    "market_adjusted_reactions": market.market_adjusted_reactions,
    "news_spillover": market.news_spillover,
    "trade_store_recovery": ingest.trade_store_recovery,
    "news_store_recovery": ingest.news_store_recovery,
    "curate_lasting_tables": curation.curate_lasting_tables,
})
