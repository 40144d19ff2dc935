"""Ad hoc metric queries written in SQL by analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenstat.operators.adhoc import sql_metrics
from lumenstat.sources import read_table

# Spend on epic items per character race: players, buyers, purchases and
# spend above a minimum amount; repeated purchase rows count once.
RACE_SPEND_QUERY = """
WITH p AS (SELECT DISTINCT * FROM game_purchases WHERE amount > :min_amount),
per_player AS (SELECT player_id, count(*) AS purchases, sum(amount) AS spend FROM p GROUP BY player_id)
SELECT pl.race, count(*) AS players, count(pp.player_id) AS buyers,
       CAST(coalesce(sum(pp.purchases), 0) AS BIGINT) AS purchases, sum(pp.spend) AS spend,
       count(pp.player_id) / count(*) AS buyer_share
FROM players pl LEFT JOIN per_player pp ON pp.player_id = pl.player_id
GROUP BY pl.race
"""


def ad_hoc_sql_metrics(spark: SparkSession, base: str, query: str = RACE_SPEND_QUERY,
                       args: dict | None = None) -> DataFrame:
    """Run an analyst's SQL metric query over the players and purchases tables."""
    tables = {"players": read_table(spark, base, "players"),
              "game_purchases": read_table(spark, base, "game_purchases")}
    return sql_metrics(spark, query, tables, args if args is not None else {"min_amount": 0})


AD_HOC_SQL_METRICS_SQL = RACE_SPEND_QUERY.replace(":min_amount", "0")
