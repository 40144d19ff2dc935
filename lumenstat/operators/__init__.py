"""Reusable analytical operators: DataFrame in, DataFrame out."""
from lumenstat.operators.explore import (describe, category_share, histogram, crosstab, correlate,
                                         compare_segments, top_k, popularity, audience_overlap, pearson)
from lumenstat.operators.product import (active_users, sessionize, ordered_funnel, cohort_retention,
                                         customer_base, revenue_metrics, rolling_active_users,
                                         user_periods)
from lumenstat.operators.ranks import exact_quantiles, grouped_medians, value_ranks, mid_ranks, distinct_counts, standings
from lumenstat.operators.graph import follow_chains
from lumenstat.operators.paths import event_paths
from lumenstat.operators.spells import merge_spells

__all__ = [name for name in dir() if not name.startswith("_")]
