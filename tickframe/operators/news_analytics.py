"""Analytics over the stored articles: bursts, near duplicates, syndication, co-mentions.

Pairwise questions are answered without emitting all pairs of a group:
near-duplicate headlines come from a prefix-filtered set-similarity join
(only pairs sharing a rare word are compared), and the co-mention graph is
built from article-to-symbol memberships, never from symbol pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.text import collapse_spaces_lower, story_key, word_set
from tickframe.functions.time import MICROS_PER_DAY, epoch_us

# ---------------------------------------------------------------- reactions by category


def category_reactions(windows: DataFrame, news: DataFrame) -> DataFrame:
    """Mean price and volume reaction per normalized news category."""
    cats = news.select(F.col("article_id").alias("news_id"), collapse_spaces_lower(F.col("category")).alias("category"))
    return _reactions_by(windows.join(cats, "news_id"), "category")


def source_reactions(windows: DataFrame, news: DataFrame) -> DataFrame:
    """Mean price and volume reaction per news source as stored (NULL a group of its own)."""
    sources = news.select(F.col("article_id").alias("news_id"), "source")
    return _reactions_by(windows.join(sources, "news_id"), "source")


def _reactions_by(joined: DataFrame, key: str) -> DataFrame:
    return joined.groupBy(key).agg(
        F.count(F.lit(1)).alias("articles"),
        F.count("price_change_pct").alias("with_price_change"),
        F.avg(F.col("price_change_pct").cast("double")).alias("mean_price_change_pct"),
        F.avg(F.col("volume_change_pct").cast("double")).alias("mean_volume_change_pct"),
    )


# ---------------------------------------------------------------- bursts


def news_bursts(news: DataFrame, window_minutes: int = 60, min_articles: int = 3) -> DataFrame:
    """Articles with at least ``min_articles`` of the same symbol in the trailing window, itself included.

    Each article is counted in its own window bucket and copied, as a source
    only, into the next bucket, so a range window per (symbol, bucket) sees
    every article of the trailing ``window_minutes``; buckets split a busy
    symbol across tasks.
    """
    width_s = window_minutes * 60
    base = news.select(F.col("article_id").alias("news_id"), "symbol", "published_at",
                       (epoch_us("published_at") / F.lit(1_000_000)).alias("_t"))
    base = base.withColumn("_b", F.floor(F.col("_t") / F.lit(width_s)).cast("long"))
    rows = base.withColumn("_target", F.lit(True)).unionByName(
        base.withColumn("_b", F.col("_b") + 1).withColumn("_target", F.lit(False)))
    w = Window.partitionBy("symbol", "_b").orderBy("_t").rangeBetween(-width_s, 0)
    counted = rows.withColumn("articles_in_window", F.count(F.lit(1)).over(w))
    return counted.where(F.col("_target") & (F.col("articles_in_window") >= min_articles)).select(
        "news_id", "symbol", "published_at", "articles_in_window")


# ---------------------------------------------------------------- syndication


def syndicated_stories(news: DataFrame) -> DataFrame:
    """Normalized headlines carried by at least two articles, with their symbols and time span."""
    keyed = news.select(story_key(F.col("headline")).alias("story_key"), "symbol", "published_at") \
        .where(F.col("story_key") != "")
    g = keyed.groupBy("story_key").agg(
        F.count(F.lit(1)).alias("articles"), F.array_sort(F.collect_set("symbol")).alias("symbols"),
        F.min("published_at").alias("first_published"), F.max("published_at").alias("last_published"))
    return g.where(F.col("articles") >= 2)


# ---------------------------------------------------------------- near duplicates


def headline_near_duplicates(news: DataFrame, threshold: float = 0.9, max_hours: int = 24) -> DataFrame:
    """Pairs of same-symbol articles at most ``max_hours`` apart with word-set Jaccard >= ``threshold``.

    Articles of a symbol and day with the same word set form a group, and the
    sets are compared once for each pair of groups. Prefix filtering makes
    this exact: with words ordered by frequency (rarest first), two sets with
    Jaccard >= t share a word among the first |s| - ceil(t·|s|) + 1 words of
    each. Groups therefore join on (symbol, prefix word, day), each also sent
    to the next day so that pairs straddling midnight meet once, and a pair
    counts only at the first prefix word that both share. Candidates, which
    grow with the square of a busy symbol's articles, are never stored or
    sent on; only groups found alike are expanded into their articles.
    """
    day = F.floor(F.col("_us") / F.lit(MICROS_PER_DAY)).cast("long")
    words = news.select("article_id", "symbol", "published_at", "headline").distinct().select(
        F.col("article_id").alias("id"), "symbol", epoch_us("published_at").alias("_us"), word_set(F.col("headline")).alias("words"))
    # A group is named by its smallest article id.
    group = F.min("id").over(Window.partitionBy("symbol", "_day", "words"))
    articles = words.where(F.size("words") > 0).withColumn("_day", day).withColumn("group", group).checkpoint()
    groups = articles.where(F.col("id") == F.col("group")).select("group", "symbol", "_day", "words")
    exploded = groups.select("group", F.explode("words").alias("w"))
    freq = exploded.groupBy("w").agg(F.count(F.lit(1)).alias("_f"))
    ranked = exploded.join(freq, "w").groupBy("group").agg(
        F.array_sort(F.collect_list(F.struct("_f", "w"))).alias("_ordered"))
    prefixes = ranked.select("group", F.expr("transform(slice(_ordered, 1, {}), x -> x.w)".format(
        "size(_ordered) - cast(ceil(size(_ordered) * {t}) as int) + 1".format(t=threshold))).alias("_prefix"))
    keyed = groups.join(prefixes, "group").checkpoint()
    side = lambda end: [F.col(c).alias(f"{c}_{end}") for c in ("group", "symbol", "_day", "words", "_prefix")]
    left = keyed.select(*side("l"), F.explode("_prefix").alias("w_l")).withColumn("met", F.explode(F.sequence("_day_l", F.col("_day_l") + 1)))
    right = keyed.select(*side("r"), F.explode("_prefix").alias("w_r"))
    sim = F.size(F.array_intersect("words_l", "words_r")).cast("double") / \
        F.size(F.array_union("words_l", "words_r")).cast("double")
    alike = left.join(right, (F.col("symbol_l") == F.col("symbol_r")) & (F.col("met") == F.col("_day_r")) & (F.col("w_l") == F.col("w_r"))
                      & ((F.col("_day_l") < F.col("_day_r")) | (F.col("group_l") <= F.col("group_r")))
                      & (F.get(F.array_intersect("_prefix_l", "_prefix_r"), F.lit(0)) == F.col("w_l")) & (sim >= threshold)) \
        .select("group_l", "group_r", sim.alias("similarity"))
    members = lambda end: articles.select(F.col("group").alias(f"group_{end}"), F.col("id").alias(f"id_{end}"), F.col("_us").alias(f"us_{end}"))
    near = F.abs(F.col("us_r") - F.col("us_l")) <= max_hours * 3_600_000_000
    once = (F.col("group_l") != F.col("group_r")) | (F.col("id_l") < F.col("id_r"))
    return alike.join(members("l"), "group_l").join(members("r"), "group_r").where(near & once).select(
        F.least("id_l", "id_r").alias("article_id_a"), F.greatest("id_l", "id_r").alias("article_id_b"), "similarity")


# ---------------------------------------------------------------- co-mention graph


def named_symbols(news: DataFrame) -> DataFrame:
    """(article, symbol) memberships: the article's own symbol and each related entry, distinct."""
    related = F.try_variant_get(F.try_parse_json("raw_json"), "$.related", "string")
    entries = F.filter(F.transform(F.split(F.coalesce(related, F.lit("")), ","), lambda x: F.trim(x)),
                       lambda x: x != "")
    names = F.array_distinct(F.concat(F.array(F.col("symbol")), entries))
    return news.select("article_id", F.explode(names).alias("symbol")).distinct()


def co_mention_components(spark: SparkSession, news: DataFrame) -> DataFrame:
    """Connected components of the co-mention graph, labelled by their smallest symbol.

    Min-label propagation over article memberships: each round, an article
    takes the smallest label among its symbols and each symbol the smallest
    label among its articles, then the label of the symbol it is labelled
    with, which halves the way that is left in a long chain. Rounds stop when no label changes; each round's
    labels are checkpointed, which cuts the growing lineage and survives the
    loss of an executor.
    """
    members = named_symbols(news).persist()
    labels = members.select("symbol").distinct().withColumn("label", F.col("symbol"))
    while True:
        art = members.join(labels, "symbol").groupBy("article_id").agg(F.min("label").alias("label"))
        new = members.join(art, "article_id").groupBy("symbol").agg(F.min("label").alias("label"))
        new = labels.join(new.withColumnRenamed("label", "_n"), "symbol", "left").select(
            "symbol", F.least(F.col("label"), F.coalesce(F.col("_n"), F.col("label"))).alias("label")).checkpoint()
        new = new.join(new.select(F.col("symbol").alias("label"), F.col("label").alias("_first")), "label").select(
            "symbol", F.col("_first").alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "_old"), "symbol").where(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    members.unpersist()
    return labels.join(sizes, "label").select("symbol", F.col("label").alias("component"), "component_size")


def co_mention_rank(spark: SparkSession, news: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                    max_rounds: int = 1000, rounds_per_job: int = 8) -> DataFrame:
    """Weighted PageRank of symbols in the co-mention graph, from memberships only.

    With w(u, v) the number of articles naming both u and v, the neighbour sum
    of v is sum over articles a naming v of (S_a - r(v)/W(v)), where
    S_a = sum over symbols u of a of r(u)/W(u) and W(u) = sum over articles
    naming u of (k_a - 1), k_a being the number of symbols a names. A round
    is therefore a window sum per article and a grouped sum per symbol over
    the memberships, with no symbol pairs. Mass of symbols without links
    (W = 0) is spread evenly over all nodes. Each round reads the previous
    ranks once, so ``rounds_per_job`` rounds are planned together and then
    checkpointed; iteration stops once a round changes the ranks by less than
    ``tol`` in sum, and it is an error if none of ``max_rounds`` does.
    """
    members = named_symbols(news)
    k = members.groupBy("article_id").agg(F.count(F.lit(1)).alias("k"))
    members = members.join(k, "article_id").checkpoint()
    nodes = members.groupBy("symbol").agg(F.sum(F.col("k") - 1).alias("W"), F.count(F.lit(1)).alias("m")).checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "symbol string, rank double")

    def step(ranks: DataFrame) -> DataFrame:
        share = F.when(F.col("W") > 0, F.col("r") / F.col("W")).otherwise(F.lit(0.0))
        rows = members.select("article_id", "symbol").join(ranks, "symbol") \
            .withColumn("_S", F.sum(share).over(Window.partitionBy("article_id")))
        per_symbol = rows.groupBy("symbol").agg(
            F.first("W").alias("W"), F.first("m").alias("m"), F.first("r").alias("r"), F.sum("_S").alias("_in"))
        # Mass of unlinked symbols, over the symbol table (one row per node).
        per_symbol = per_symbol.withColumn(
            "_d", F.sum(F.when(F.col("W") == 0, F.col("r")).otherwise(F.lit(0.0))).over(Window.partitionBy()))
        new_r = F.lit((1 - damping) / n) + F.lit(damping) * (
            F.col("_in") - F.col("m") * share + F.col("_d") / F.lit(n))
        return per_symbol.select("symbol", "W", "m", new_r.alias("r"), F.abs(new_r - F.col("r")).alias("_delta"))

    ranks = nodes.select("symbol", "W", "m", F.lit(1.0 / n).alias("r"))
    done = 0
    while done < max_rounds:
        for _ in range(min(rounds_per_job, max_rounds - done)):
            ranks = step(ranks.select("symbol", "W", "m", "r"))
            done += 1
        ranks = ranks.checkpoint()
        if (ranks.agg(F.sum("_delta")).first()[0] or 0.0) < tol:
            return ranks.select("symbol", F.col("r").alias("rank"))
    raise RuntimeError(f"ranks still changed by {tol} or more after {max_rounds} rounds")
