"""Every usage-table job against its expected-result SQL, on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_matches_sql, data_root
from usagelens.plans import usage_jobs as J

CASES = [
    (J.read_usage_table_job, J.READ_USAGE_TABLE_SQL, False),
    (J.rows_per_period, J.ROWS_PER_PERIOD_SQL, True),
    (J.distinct_entity_count, J.DISTINCT_ENTITY_COUNT_SQL, True),
    (J.period_summary, J.PERIOD_SUMMARY_SQL, True),
    (J.entity_first_last_seen, J.ENTITY_FIRST_LAST_SEEN_SQL, False),
    (J.mean_usage, J.MEAN_USAGE_SQL, True),
    (J.mean_usage_in_range, J.MEAN_USAGE_IN_RANGE_SQL, True),
    (J.total_usage, J.TOTAL_USAGE_SQL, True),
    (J.total_usage_in_range, J.TOTAL_USAGE_IN_RANGE_SQL, True),
    (J.top_usage_pct, J.TOP_USAGE_PCT_SQL, True),
    (J.top_usage_pct_in_range, J.TOP_USAGE_PCT_IN_RANGE_SQL, True),
    (J.metagame_concentration, J.METAGAME_CONCENTRATION_SQL, False),
    (J.teammate_totals, J.TEAMMATE_TOTALS_SQL, True),
    (J.item_totals, J.ITEM_TOTALS_SQL, True),
    (J.move_totals, J.MOVE_TOTALS_SQL, True),
    (J.spread_totals, J.SPREAD_TOTALS_SQL, True),
    (J.ability_totals, J.ABILITY_TOTALS_SQL, True),
    (J.nature_totals, J.NATURE_TOTALS_SQL, True),
    (J.top_teammates, J.TOP_TEAMMATES_SQL, True),
    (J.top_items, J.TOP_ITEMS_SQL, True),
    (J.top_moves, J.TOP_MOVES_SQL, True),
    (J.item_share_series, J.ITEM_SHARE_SERIES_SQL, True),
    (J.move_history, J.MOVE_HISTORY_SQL, True),
    (J.move_history_series, J.MOVE_HISTORY_SERIES_SQL, True),
    (J.move_users, J.MOVE_USERS_SQL, True),
    (J.all_move_histories, J.ALL_MOVE_HISTORIES_SQL, False),
    (J.move_key_variants, J.MOVE_KEY_VARIANTS_SQL, False),
    (J.facet_long_view, J.FACET_LONG_VIEW_SQL, False),
    (J.all_entity_facet_totals, J.ALL_ENTITY_FACET_TOTALS_SQL, False),
    (J.top_keys_per_entity_facet, J.TOP_KEYS_PER_ENTITY_FACET_SQL, False),
    (J.monthly_usage_ranking, J.MONTHLY_USAGE_RANKING_SQL, False),
    (J.top_entities_per_period, J.TOP_ENTITIES_PER_PERIOD_SQL, False),
    (J.rank_change_month_over_month, J.RANK_CHANGE_MONTH_OVER_MONTH_SQL, False),
    (J.cumulative_usage_to_date, J.CUMULATIVE_USAGE_TO_DATE_SQL, False),
    (J.moving_average_usage, J.MOVING_AVERAGE_USAGE_SQL, False),
    (J.new_entities_per_period, J.NEW_ENTITIES_PER_PERIOD_SQL, False),
    (J.dropped_entities_per_period, J.DROPPED_ENTITIES_PER_PERIOD_SQL, False),
    (J.usage_presence_gaps, J.USAGE_PRESENCE_GAPS_SQL, False),
    (J.yearly_usage_rollup, J.YEARLY_USAGE_ROLLUP_SQL, False),
    (J.usage_series, J.USAGE_SERIES_SQL, True),
    (J.rising_falling_entities, J.RISING_FALLING_ENTITIES_SQL, False),
    (J.usage_table_checks, J.USAGE_TABLE_CHECKS_SQL, False),
    (J.teammate_reciprocity, J.TEAMMATE_RECIPROCITY_SQL, False),
    (J.teammate_pair_totals, J.TEAMMATE_PAIR_TOTALS_SQL, False),
    (J.mutual_top_teammates, J.MUTUAL_TOP_TEAMMATES_SQL, False),
    (J.teammate_triangles, J.TEAMMATE_TRIANGLES_SQL, False),
    (J.format_usage_ranking, J.FORMAT_USAGE_RANKING_SQL, False),
    (J.teammate_synergy, J.TEAMMATE_SYNERGY_SQL, False),
    (J.stat_investment, J.STAT_INVESTMENT_SQL, False),
    (J.like_for_like_usage, J.LIKE_FOR_LIKE_USAGE_SQL, False),
    (J.cutoff_usage_comparison, J.CUTOFF_USAGE_COMPARISON_SQL, True),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql, ordered):
    assert_matches_sql(job(spark, tables), tables, sql, ordered)
