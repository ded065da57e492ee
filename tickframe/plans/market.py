"""Jobs over the stored trade and article tables: bars, reactions, daily views.

Each job takes a session and the folder holding the tables
(``<tables_dir>/<name>.parquet``) and returns a DataFrame; nothing is
collected. Jobs that maintain a table write it under the shared checkpoint
folder and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import article_subjects as AS
from tickframe.operators import article_tone as AT
from tickframe.operators import bars as B
from tickframe.operators import daily as D
from tickframe.operators import news_studies as NS
from tickframe.operators import reactions as R
from tickframe.operators import training_set as TS
from tickframe.session import checkpoint_dir, prepare, scratch_path
from tickframe.sources.sinks import read_written, write_table
from tickframe.sources.tables import read_table


def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "trade_ticks")


def _news(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "news_articles")


def write_bars(spark: SparkSession, bars: DataFrame, path: str) -> DataFrame:
    """Write the bar table partitioned by the UTC date of the bar and read it back."""
    dated = bars.withColumn("bar_date", F.to_date("window_start"))
    write_table(dated, path, ["bar_date"])
    return read_written(spark, path, dated.schema).select(*bars.columns)


def trade_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute OHLCV bars over all stored trades, written as the bar table."""
    bars = B.trade_summaries(_trades(spark, tables_dir), 5)
    return write_bars(spark, bars, scratch_path(spark, "trade_summaries"))


def trade_summaries_7min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-minute bars, restarting at every hour."""
    return B.trade_summaries(_trades(spark, tables_dir), 7)


def news_trade_windows(spark: SparkSession, tables_dir: str, pre_minutes: int = 15, post_minutes: int = 60) -> DataFrame:
    """Reaction rows for every stored article."""
    return R.news_trade_windows(_news(spark, tables_dir), _trades(spark, tables_dir), pre_minutes, post_minutes)


def multi_window_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.multi_window_reactions(_news(spark, tables_dir), _trades(spark, tables_dir), (5, 15, 30, 60))


def event_trades(spark: SparkSession, tables_dir: str, pre_minutes: int = 15, post_minutes: int = 60) -> DataFrame:
    return R.event_trades(_news(spark, tables_dir), _trades(spark, tables_dir), pre_minutes, post_minutes)


def stale_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = read_table(prepare(spark), tables_dir, "reaction_history")
    return R.stale_reactions(history, _trades(spark, tables_dir))


def company_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.company_events(_trades(spark, tables_dir), _news(spark, tables_dir))


def daily_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.daily_trades(_trades(spark, tables_dir))


def daily_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.daily_news(_news(spark, tables_dir))


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.daily_counts(company_events(spark, tables_dir))


def screen_company_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.screen_company_days(company_events(spark, tables_dir), 3, 2.0)


def top_movers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.top_movers_daily(company_events(spark, tables_dir), 5)


def top_news_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.top_news_reactions(news_trade_windows(spark, tables_dir), 10)


def news_only_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.news_only_days(_trades(spark, tables_dir), _news(spark, tables_dir))


def trades_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.trades_per_symbol(_trades(spark, tables_dir))


def bar_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bar_returns(B.trade_summaries(_trades(spark, tables_dir), 5))


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.rolling_volatility(bar_returns(spark, tables_dir), 12)


def abnormal_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.abnormal_bars(B.trade_summaries(_trades(spark, tables_dir), 5), 12, 3.0)


def trading_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.trading_sessions(_trades(spark, tables_dir), 5)


def bad_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bad_ticks(_trades(spark, tables_dir), 5.0)


def conditions_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.conditions_breakdown(_trades(spark, tables_dir))


def asof_price_at_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickframe.operators import asof

    return asof.asof_price_at_publication(_news(spark, tables_dir), _trades(spark, tables_dir))


def price_path_after_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickframe.operators import asof

    return asof.price_path_after_news(_news(spark, tables_dir), _trades(spark, tables_dir))


def category_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickframe.operators import news_analytics as NA

    return NA.category_reactions(news_trade_windows(spark, tables_dir), _news(spark, tables_dir))


def news_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickframe.operators import news_analytics as NA

    return NA.news_bursts(_news(spark, tables_dir), 60, 3)


def syndicated_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickframe.operators import news_analytics as NA

    return NA.syndicated_stories(_news(spark, tables_dir))


def headline_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickframe.operators import news_analytics as NA

    checkpoint_dir(spark)
    return NA.headline_near_duplicates(_news(spark, tables_dir), 0.9, 24)


def co_mention_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickframe.operators import news_analytics as NA

    checkpoint_dir(spark)
    return NA.co_mention_components(spark, _news(spark, tables_dir))


def co_mention_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickframe.operators import news_analytics as NA

    checkpoint_dir(spark)
    return NA.co_mention_rank(spark, _news(spark, tables_dir))


def intraday_volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickframe.operators import profile

    return profile.intraday_volume_profile(_trades(spark, tables_dir))


def missing_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickframe.operators import profile

    return profile.missing_bars(read_table(prepare(spark), tables_dir, "watchlist"), _trades(spark, tables_dir))


def return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickframe.operators import profile

    return profile.return_correlation(bar_returns(spark, tables_dir), 30)


def symbol_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickframe.operators import profile

    return profile.symbol_clusters(spark, _trades(spark, tables_dir), 5)


def source_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average market reaction per news source, to see whose stories move prices."""
    from tickframe.operators import news_analytics as NA

    return NA.source_reactions(news_trade_windows(spark, tables_dir), _news(spark, tables_dir))


def overnight_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each stock reopened against its last close, with the news that came while the market was closed."""
    return NS.overnight_gaps(_trades(spark, tables_dir), _news(spark, tables_dir))


def news_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily results of following the first move after each article for an hour."""
    checkpoint_dir(spark)
    return NS.news_backtest(_news(spark, tables_dir), _trades(spark, tables_dir), 60)


def news_volume_surprise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume in the hour after each article against the stock's usual volume at that time of day."""
    return NS.news_volume_surprise(_news(spark, tables_dir), _trades(spark, tables_dir), 60)


def market_adjusted_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock's return in the hour after an article, beyond that of the rest of the watchlist."""
    return NS.market_adjusted_reactions(_news(spark, tables_dir), _trades(spark, tables_dir), read_table(spark, tables_dir, "watchlist"), 60)


def news_spillover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether news about one company also moves the other companies its articles name."""
    return NS.news_spillover(_news(spark, tables_dir), _trades(spark, tables_dir), 15, 60)


def reaction_training_set(spark: SparkSession, tables_dir: str, horizon_minutes: int = 60) -> DataFrame:
    """Training examples of market reaction for every article, written as a table and read back."""
    rows = TS.reaction_training_set(_news(spark, tables_dir), _trades(spark, tables_dir), horizon_minutes)
    path = scratch_path(spark, "reaction_training_set")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def news_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good or bad each article is for its company, written as a table, beside the return of the hour after it."""
    rows = AT.news_sentiment(_news(spark, tables_dir), _trades(spark, tables_dir), 60)
    path = scratch_path(spark, "news_sentiment")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def news_tone_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean return in the hour after articles, by their tone."""
    return AT.tone_returns(news_sentiment(spark, tables_dir))


def misfiled_articles(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every article with the company its text is about; the learned ``model`` and its ``quality`` are stored under ``root``."""
    articles = AS.with_words(_news(spark, tables_dir))
    root = root or scratch_path(spark, "article_subjects")
    AS.learn_subjects(articles).write.mode("overwrite").parquet(f"{root}/model")
    judged = AS.judge_subjects(articles, spark.read.parquet(f"{root}/model"))
    judged.write.mode("overwrite").parquet(f"{root}/judged")
    judged = spark.read.schema(judged.schema).parquet(f"{root}/judged")
    AS.share_right(articles, judged).write.mode("overwrite").parquet(f"{root}/quality")
    return judged
