"""Online-game economy: who pays real money, whether paying depends on the
character race, and how epic items are bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.operators import filter_by_activity, independence_test, purchase_profile, sessionize
from lumenstat.operators.common import count_where, safe_div
from lumenstat.operators.ranks import exact_quantiles
from lumenstat.sources import read_table


def _purchases(spark: SparkSession, base: str) -> DataFrame:
    """Purchases with repeated rows once (rows equal in transaction_id are copies)."""
    return read_table(spark, base, "game_purchases").dropDuplicates(["transaction_id"])


def payer_share_by_race(spark: SparkSession, base: str) -> DataFrame:
    """Share of players who bought in-game currency with real money, per race
    and overall (race NULL). The denominator is every player of the group."""
    players = read_table(spark, base, "players")
    return players.rollup("race").agg(
        F.count(F.lit(1)).alias("players"), count_where(F.col("payer") == 1).alias("payers")
    ).withColumn("payer_share", safe_div(F.col("payers"), F.col("players")))


PAYER_SHARE_BY_RACE_SQL = """
SELECT race, count(*) AS players, count(*) FILTER (WHERE payer = 1) AS payers,
       count(*) FILTER (WHERE payer = 1) / count(*) AS payer_share
FROM players GROUP BY ROLLUP (race)
"""


def payer_race_independence(spark: SparkSession, base: str) -> DataFrame:
    """Chi-square test of whether being a payer depends on the race: one row
    with n, races, chi2, dof, p_value, Cramér's V and the smallest expected count."""
    players = read_table(spark, base, "players")
    res = independence_test(players, "race", "payer")
    return res.select("n", F.col("rows_k").alias("races"), "chi2", "dof", "p_value", "cramers_v", "min_expected")


# The p-value uses the closed form of the chi-square tail for even degrees of
# freedom, exp(-x/2) * sum_{i<k/2} (x/2)^i / i!.
PAYER_RACE_INDEPENDENCE_SQL = """
WITH cells AS (SELECT race, payer, count(*) AS o FROM players GROUP BY race, payer),
r AS (SELECT race, sum(o) AS rt FROM cells GROUP BY race),
c AS (SELECT payer, sum(o) AS ct FROM cells GROUP BY payer),
n AS (SELECT sum(o) AS n FROM cells),
grid AS (SELECT r.race, c.payer, r.rt * c.ct / n.n AS e, coalesce(cells.o, 0) AS o
         FROM r CROSS JOIN c CROSS JOIN n
         LEFT JOIN cells ON cells.race = r.race AND cells.payer = c.payer),
s AS (SELECT sum((o - e) * (o - e) / e) AS chi2, min(e) AS min_expected FROM grid),
k AS (SELECT (SELECT count(*) FROM r) AS races, (SELECT count(*) FROM c) AS cols)
SELECT CAST(n.n AS BIGINT) AS n, k.races, s.chi2, CAST((k.races - 1) * (k.cols - 1) AS BIGINT) AS dof,
       exp(-s.chi2 / 2) * list_sum(list_transform(range(CAST((k.races - 1) * (k.cols - 1) / 2 AS BIGINT)),
           lambda i: pow(s.chi2 / 2, i) / gamma(i + 1))) AS p_value,
       sqrt(s.chi2 / (n.n * (least(k.races, k.cols) - 1))) AS cramers_v, s.min_expected
FROM s, n, k
"""


def epic_item_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per epic item: purchases, share of purchases, buyers, share of buyers,
    mean amount, mean days between a buyer's repeats, zero-amount purchases."""
    return purchase_profile(_purchases(spark, base), "player_id", "item_code", "bought_at", "amount")


EPIC_ITEM_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT * FROM game_purchases),
nz AS (SELECT * FROM p WHERE amount <> 0),
gaps AS (SELECT item_code, player_id, amount,
           (epoch_us(bought_at) - epoch_us(lag(bought_at) OVER (
               PARTITION BY player_id, item_code ORDER BY bought_at, transaction_id))) / 86400000000.0 AS gap
         FROM nz),
per AS (SELECT item_code, count(*) AS purchases, count(DISTINCT player_id) AS buyers,
               avg(amount) AS mean_amount, avg(gap) AS mean_repeat_days FROM gaps GROUP BY item_code),
tot AS (SELECT count(*) AS n, count(DISTINCT player_id) AS b FROM nz),
z AS (SELECT item_code, count(*) AS zero_amount FROM p WHERE amount = 0 GROUP BY item_code)
SELECT item_code, coalesce(purchases, 0) AS purchases, coalesce(purchases / n, 0) AS purchase_share,
       coalesce(buyers, 0) AS buyers, coalesce(buyers / b, 0) AS buyer_share, mean_amount,
       mean_repeat_days, coalesce(zero_amount, 0) AS zero_amount
FROM per FULL JOIN z USING (item_code) CROSS JOIN tot
"""


def epic_buyers_by_payer(spark: SparkSession, base: str) -> DataFrame:
    """Payers against non-payers per race: share buying epic items, mean
    purchases and spend per buyer. Purchases are reduced to one row per
    player before the join, so players without purchases stay in the
    denominator and purchases of unknown players drop out."""
    players = read_table(spark, base, "players")
    per_player = (_purchases(spark, base).where(F.col("amount") > 0).groupBy("player_id")
                  .agg(F.count(F.lit(1)).alias("__n"), F.sum("amount").alias("__spend")))
    joined = players.join(per_player, on="player_id", how="left")
    return joined.groupBy("race", "payer").agg(
        F.count(F.lit(1)).alias("players"), F.count("__n").alias("buyers"),
        safe_div(F.count("__n"), F.count(F.lit(1))).alias("buyer_share"),
        safe_div(F.sum("__n"), F.count("__n")).alias("mean_purchases"),
        F.try_divide(F.sum("__spend"), F.count("__n").cast("double")).alias("mean_spend"))


EPIC_BUYERS_BY_PAYER_SQL = """
WITH p AS (SELECT player_id, count(*) AS n, sum(amount) AS spend
           FROM (SELECT DISTINCT * FROM game_purchases) WHERE amount > 0 GROUP BY player_id)
SELECT race, payer, count(*) AS players, count(p.n) AS buyers, count(p.n) / count(*) AS buyer_share,
       sum(p.n) / nullif(count(p.n), 0) AS mean_purchases, sum(p.spend) / nullif(count(p.n), 0) AS mean_spend
FROM players LEFT JOIN p USING (player_id)
GROUP BY race, payer
"""


def players_without_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Players with no epic-item purchase of any amount (an anti join)."""
    players = read_table(spark, base, "players").select("player_id", "race", "payer")
    return filter_by_activity(players, read_table(spark, base, "game_purchases"), "player_id", active=False)


PLAYERS_WITHOUT_PURCHASES_SQL = """
SELECT player_id, race, payer FROM players
WHERE player_id NOT IN (SELECT player_id FROM game_purchases WHERE player_id IS NOT NULL)
"""


def game_purchase_anomalies(spark: SparkSession, base: str, k: float = 3.0) -> DataFrame:
    """Per day: purchases, zero-amount purchases and purchases above the
    fixed upper fence q3 + k (q3 - q1) of positive amounts, plus revenue.
    The fence is one global number, computed once and broadcast."""
    purchases = _purchases(spark, base)
    q = exact_quantiles(purchases.where(F.col("amount") > 0), "amount", [0.25, 0.75], ["q1", "q3"])
    fence = q.select((F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("fence"))
    rows = purchases.join(F.broadcast(fence), on=F.lit(True), how="left")
    return rows.groupBy(F.to_date("bought_at").alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"), count_where(F.col("amount") == 0).alias("zero_amount"),
        count_where(F.col("amount") > F.col("fence")).alias("above_fence"),
        F.first("fence").alias("fence"), F.sum("amount").alias("revenue"))


GAME_PURCHASE_ANOMALIES_SQL = """
WITH p AS (SELECT DISTINCT * FROM game_purchases),
f AS (SELECT quantile_cont(amount, 0.75) + 3 * (quantile_cont(amount, 0.75) - quantile_cont(amount, 0.25)) AS fence
      FROM p WHERE amount > 0)
SELECT CAST(bought_at AS DATE) AS day, count(*) AS purchases,
       count(*) FILTER (WHERE amount = 0) AS zero_amount,
       count(*) FILTER (WHERE amount > f.fence) AS above_fence, any_value(f.fence) AS fence,
       sum(amount) AS revenue
FROM p CROSS JOIN f GROUP BY CAST(bought_at AS DATE)
"""


BURST_GAP_SECONDS = 3600


def game_purchase_sessions(spark: SparkSession, base: str) -> DataFrame:
    """How epic items are bought in runs: each player's purchases are cut
    into bursts by pauses longer than an hour, and per race (purchases of
    players missing from the player list are left out): buyers, bursts,
    mean items and mean spend per burst, and the share of bursts with more
    than one item. Bursts come from the slice-based sessionizer, so a player
    with a huge share of purchases is spread over tasks."""
    bursts = sessionize(_purchases(spark, base), "player_id", "bought_at", BURST_GAP_SECONDS,
                        {"spend": F.sum("amount")})
    players = read_table(spark, base, "players").select("player_id", "race")
    return bursts.join(players, on="player_id", how="inner").groupBy("race").agg(
        F.count_distinct("player_id").alias("buyers"), F.count(F.lit(1)).alias("bursts"),
        F.avg("events").alias("items_per_burst"), F.avg("spend").alias("spend_per_burst"),
        safe_div(count_where(F.col("events") > 1), F.count(F.lit(1))).alias("multi_item_share"))


GAME_PURCHASE_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM game_purchases),
g AS (SELECT *, CASE WHEN lag(bought_at) OVER w IS NULL
                      OR epoch_us(bought_at) - epoch_us(lag(bought_at) OVER w) > 3600000000 THEN 1 ELSE 0 END AS brk
      FROM p WINDOW w AS (PARTITION BY player_id ORDER BY bought_at, transaction_id)),
n AS (SELECT *, sum(brk) OVER (PARTITION BY player_id ORDER BY bought_at, transaction_id
                               ROWS UNBOUNDED PRECEDING) AS sid FROM g),
s AS (SELECT player_id, sid, count(*) AS items, sum(amount) AS spend FROM n GROUP BY ALL)
SELECT pl.race, count(DISTINCT s.player_id) AS buyers, count(*) AS bursts, avg(items) AS items_per_burst,
       avg(spend) AS spend_per_burst, count(*) FILTER (WHERE items > 1) / count(*) AS multi_item_share
FROM s JOIN players pl USING (player_id) GROUP BY pl.race
"""


def epic_item_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Which epic items the same players buy: for each two items, their buyers, the
    players who bought both, how much more often than by chance (``lift``) and how
    many bought the one or the other first.

    Purchases shrink to one row per player and item before pairs are made, so a
    player never gives more pairs than the item list has, however much they buy."""
    first = (_purchases(spark, base).where("amount > 0").groupBy("player_id", "item_code")
             .agg(F.min("bought_at").alias("at")))
    buyers = first.agg(F.count_distinct("player_id").alias("buyers"))
    items = first.groupBy("item_code").agg(F.count(F.lit(1)).alias("n"))
    a, b = (first.select("player_id", F.col("item_code").alias(f"item_{x}"), F.col("at").alias(f"at_{x}")) for x in "ab")
    pairs = a.join(b, "player_id").where("item_a < item_b").groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("buyers_both"), count_where(F.col("at_a") < F.col("at_b")).alias("a_first"),
        count_where(F.col("at_b") < F.col("at_a")).alias("b_first"))
    for x in "ab":
        pairs = pairs.join(items.select(F.col("item_code").alias(f"item_{x}"), F.col("n").alias(f"buyers_{x}")), f"item_{x}")
    lift = safe_div(F.col("buyers_both") * F.col("buyers"), F.col("buyers_a") * F.col("buyers_b"))
    return pairs.join(F.broadcast(buyers), on=F.lit(True)).select(
        "item_a", "item_b", "buyers_a", "buyers_b", "buyers_both", lift.alias("lift"), "a_first", "b_first")


EPIC_ITEM_PAIRS_SQL = """
WITH f AS (SELECT player_id, item_code, min(bought_at) AS t FROM (SELECT DISTINCT ON (transaction_id) * FROM game_purchases)
           WHERE amount > 0 GROUP BY ALL),
n AS (SELECT item_code, count(*) AS n FROM f GROUP BY 1)
SELECT a.item_code AS item_a, b.item_code AS item_b, any_value(na.n) AS buyers_a, any_value(nb.n) AS buyers_b,
       count(*) AS buyers_both, count(*) * (SELECT count(DISTINCT player_id) FROM f) / (any_value(na.n) * any_value(nb.n)) AS lift,
       count(*) FILTER (a.t < b.t) AS a_first, count(*) FILTER (b.t < a.t) AS b_first
FROM f a JOIN f b ON a.player_id = b.player_id AND a.item_code < b.item_code
JOIN n na ON na.item_code = a.item_code JOIN n nb ON nb.item_code = b.item_code GROUP BY 1, 2
"""
