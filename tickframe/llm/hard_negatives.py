"""Hard negatives: rows of another label that score almost as high as a positive example.

Exact, by joins against a score threshold. Each block of rows keeps an
inverted index, a list of rows for every few dimensions. A row is left out of
the lists of its last dimensions as soon as the norm of what is left can't
reach the threshold on its own. A query adds up partial scores list by list
and drops rows whose score can't reach the threshold with all that is still
to come. Queries that found too few rows ask again with a lower threshold.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.tables import materialise
from tickframe.llm.vectors import fixed_point, is_finite

#: Larger entries, after scaling, count as this, so that scores of up to 8192 dimensions are exact as floating point too.
LARGEST = 2**20
#: Dimensions that share a list.
STEP = 8
#: Relative error of sums of products in floating point.
SLACK = 1e-12


class ScoreIndex:
    """Rows by dimension, for queries that ask for at least ``least`` times their own norm."""

    def __init__(self, rows: np.ndarray, least: float) -> None:
        steps = -(-rows.shape[1] // STEP)
        squares = np.add.reduceat(rows.astype(float) ** 2, np.arange(0, rows.shape[1], STEP), axis=1)
        #: Norm of each row from a step on.
        rest = np.sqrt(np.hstack([np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros((len(rows), 1))]))
        listed = (rest[:, :steps] * (1 + SLACK) >= least).sum(axis=1) if least > 0 else np.full(len(rows), steps)
        self.order = np.argsort(-listed, kind="stable")
        self.rows, self.rest, self.listed = rows[self.order], rest[self.order], listed[self.order]
        self.lists = [self.rows[: (listed > k).sum(), k * STEP : (k + 1) * STEP].astype(float) for k in range(steps)]

    def reaching(self, query: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of all rows that score at least ``least``."""
        parts = [query[k * STEP : (k + 1) * STEP].astype(float) for k in range(len(self.lists))]
        ahead = np.sqrt(np.cumsum([0.0, *(float(p @ p) for p in reversed(parts))])[::-1])
        alive = np.arange(len(self.lists[0]))
        scores = np.zeros(len(alive))
        for k, (entries, part) in enumerate(zip(self.lists, parts)):
            count = np.searchsorted(alive, len(entries))
            scores[:count] += (entries if count == len(entries) else entries[alive[:count]]) @ part
            seen = np.minimum(self.listed[alive], k + 1)
            kept = scores + self.rest[alive, seen] * ahead[seen] + SLACK * self.rest[alive, 0] * ahead[0] >= least
            alive, scores = alive[kept], scores[kept]
        exact = self.rows[alive] @ query
        return self.order[alive[exact >= least]], exact[exact >= least]


def _start(low: float, high: float, mean: float, spread: float, share: float) -> float:
    """Threshold above which about ``share`` of all scores lie, apart from those above ``high``."""
    if spread <= 0:
        return float(low)
    scores = NormalDist(mean, spread)
    share += 1 - scores.cdf(high)
    return max(float(low), scores.inv_cdf(1 - share)) if 0 < share < 1 else float(low)


def _search(rows: pd.DataFrame, windows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of one block for each window, as far as they reach the window's threshold."""
    found = []
    if len(rows) and len(windows):
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        norms = np.array([np.sqrt(float((x.astype(float) ** 2).sum())) for x in windows["x"]])
        index = ScoreIndex(np.stack(rows["x"]), float((windows["least"] / np.maximum(norms, 1e-9)).min()))
        for query_id, own in windows.groupby("query_id"):
            at, scores = index.reaching(own["x"].iloc[0], own["least"].min())
            at, scores = at[ids[at] != query_id], scores[ids[at] != query_id]
            same = labels[at] == own["label"].iloc[0]
            for w in own.itertuples():
                fits = np.flatnonzero((same == w.same) & (scores >= w.least) & (scores <= w.high))
                best = fits[np.lexsort((ids[at[fits]], -scores[fits]))[:k]]
                found += zip([query_id] * len(best), [w.window] * len(best), ids[at[best]], scores[best])
    return pd.DataFrame(found, columns=["query_id", "window", "id", "score"]).astype("int64")


def fill_windows(rows: DataFrame, windows: DataFrame, k: int, block_rows: int = 8192, query_rows: int = 2048) -> DataFrame:
    """(query_id, window, id, score, rank): the ``k`` best rows with a score between ``low`` and ``high``, for each window.

    ``rows``: (id, x, label). ``windows``: (query_id, window, x, label, same,
    low, high), where ``same`` asks for rows of the query's own label or of all
    others. Thresholds start where a normal distribution with the mean and
    spread of each dimension has a few times ``k`` scores, and fall until the
    window is full or ``low`` is reached.
    """
    place = F.posexplode("x").alias("place", "entry")
    entry = F.col("entry").cast("double")
    spread = {(r["length"], r["place"]): r for r in rows.select(F.size("x").alias("length"), place).groupBy("length", "place").agg(
        F.avg(entry).alias("mean"), F.var_pop(entry).alias("variance"), F.avg(entry * entry).alias("power")).collect()}  # one row per dimension
    lengths = {length: [spread[length, i] for i in range(length)] for length in {length for length, _ in spread}}
    means, variances = ({n: np.array([r[name] for r in own]) for n, own in lengths.items()} for name in ("mean", "variance"))
    # Strong dimensions first, so that the norm of the others falls soon.
    order = {n: np.argsort([-r["power"] for r in own], kind="stable") for n, own in lengths.items()}
    total = rows.count()
    pools = rows.groupBy("label").agg(F.count("*").alias("alike"))
    windows = windows.join(pools, "label", "left").withColumn("pool", F.when(F.col("same"), F.col("alike")).otherwise(total - F.coalesce("alike", F.lit(0))))
    open_windows = materialise(windows.drop("alike").where("low <= high and pool > 0"), "windows")
    blocks, results, wanted = -(-total // block_rows) or 1, [], 4.0 * k

    def dealt(df: DataFrame, id_column: str, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64(id_column), F.lit(own_blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))).withColumn("length", F.size("x")))

    while count := open_windows.count():

        @F.pandas_udf("double")
        def least(x: pd.Series, low: pd.Series, high: pd.Series, pool: pd.Series) -> pd.Series:
            scores = [(float(v @ means[len(v)]), float(np.sqrt(v.astype(float) ** 2 @ variances[len(v)]))) if len(v) in means else (0.0, 0.0) for v in x]
            return pd.Series([_start(a, b, mean, sd, wanted / p) for a, b, p, (mean, sd) in zip(low, high, pool, scores)])

        def search(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            for side in (left, right):
                side["x"] = [x[order[key[2]]] for x in side["x"]]
            return _search(left, right, k)

        asked = materialise(open_windows.withColumn("least", least("x", "low", "high", "pool")), "asked")
        query_blocks, keys = -(-count // query_rows), ["block", "query_block", "length"]
        found = (dealt(rows, "id", "block", blocks, "query_block", query_blocks).groupBy(*keys)
                 .cogroup(dealt(asked, "query_id", "query_block", query_blocks, "block", blocks).groupBy(*keys))
                 .applyInPandas(search, "query_id long, window long, id long, score long"))
        rank = F.row_number().over(Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "id"))
        best = materialise(found.withColumn("rank", rank).where(F.col("rank") <= k), "found")
        full = best.groupBy("query_id", "window").agg(F.count("*").alias("held"))
        judged = asked.join(full, ["query_id", "window"], "left").withColumn("done", (F.coalesce("held", F.lit(0)) == k) | (F.col("least") <= F.col("low")))
        results.append(best.join(judged.where("done").select("query_id", "window"), ["query_id", "window"], "left_semi"))
        open_windows = materialise(judged.where("not done").drop("held", "done", "least"), "windows")
        wanted *= 16
    out = rows.sparkSession.createDataFrame([], "query_id long, window long, id long, score long, rank int")
    for part in results:
        out = out.unionByName(part)
    return out


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
                   scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score close to the positive.

    A score is the inner product with the anchor, of entries rounded down to
    units of 1/``scale``. ``positives`` rows of the anchor's label with the
    highest scores are its positives; negatives score between ``least_percent``
    and ``most_percent`` of the positive, best first. Ties go to the smaller
    id. Columns: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score. ``anchors`` has the columns of ``vectors``.

    Rows without an id or label, and vectors that are null or hold null or
    non-finite entries, take no part. Of rows that repeat an id, the smallest
    vector and label counts. Vectors are only compared with those of the same
    length, and empty ones with none. Entries beyond 2**20 after scaling count as that.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector_column)
        kept = df.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & is_finite(v) & (F.size(v) > 0))
        rows = kept.select(F.col(id_column).cast("long").alias("id"), F.struct(fixed_point(v, scale, LARGEST).alias("x"), F.col(label_column).alias("label")).alias("row"))
        return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")

    rows = materialise(usable(vectors), "labelled-vectors")
    asked = materialise(usable(anchors).withColumnRenamed("id", "query_id"), "anchors")
    any_score = F.lit(2**62)
    nearest = fill_windows(rows, asked.select("*", F.lit(0).cast("long").alias("window"), F.lit(True).alias("same"), (-any_score).alias("low"), any_score.alias("high")), positives)
    pairs = materialise(nearest.where("score >= 0").select("query_id", F.col("id").alias("window"), F.col("score").alias("positive_score")), "positives")
    low = F.floor((F.col("positive_score") * least_percent + 99).cast("decimal(20,0)") / 100).cast("long")
    high = F.floor((F.col("positive_score") * most_percent).cast("decimal(20,0)") / 100).cast("long")
    found = fill_windows(rows, pairs.join(asked, "query_id").select("query_id", "window", "x", "label", F.lit(False).alias("same"), low.alias("low"), high.alias("high")), negatives)
    return found.join(pairs, ["query_id", "window"]).select(
        F.col("query_id").alias("anchor_id"), F.col("window").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
