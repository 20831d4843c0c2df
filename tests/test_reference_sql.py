"""Each job against its reference SQL, run by DuckDB over the same input tables."""

import os

import pytest

from strata.plans import actors, games, players, shop, stocks, web

from support import assert_same_rows, duckdb_rows

CASES = [
    (actors.actors_scd_backfill, actors.ACTORS_SCD_SQL),
    (actors.actors_cumulate_year, actors.ACTORS_CUMULATIVE_SNAPSHOT_SQL),
    (actors.actors_scd_increment, actors.ACTORS_SCD_SQL),
    (games.team_vertices, games.TEAM_VERTICES_SQL),
    (games.player_game_edges, games.PLAYER_GAME_EDGES_SQL),
    (games.player_player_edges, games.PLAYER_PLAYER_EDGES_SQL),
    (games.top_player_games, games.TOP_PLAYER_GAMES_SQL),
    (web.monthly_hit_arrays, web.MONTHLY_HIT_ARRAYS_SQL),
    (web.visitor_ids, web.VISITOR_IDS_SQL),
    (web.client_program_traffic, web.CLIENT_PROGRAM_TRAFFIC_SQL),
    (players.draft_position_outcomes, players.DRAFT_POSITION_OUTCOMES_SQL),
    (web.experiment_assignment, web.EXPERIMENT_ASSIGNMENT_SQL),
    (web.experiment_conversions, web.EXPERIMENT_CONVERSIONS_SQL),
    (web.experiment_daily_readout, web.EXPERIMENT_DAILY_READOUT_SQL),
    (web.signup_funnel_by_source, web.SIGNUP_FUNNEL_BY_SOURCE_SQL),
    (web.sessionize_daily_increment, web.SESSIONIZE_IP_HOST_SQL),
    (web.events_sorted, web.EVENTS_SORTED_SQL),
    (web.host_hits_5min_backfill, web.HOST_HITS_5MIN_SQL),
    (web.host_referrer_hits_5min_backfill, web.HOST_REFERRER_HITS_5MIN_SQL),
    (web.sessionize_ip_host, web.SESSIONIZE_IP_HOST_SQL),
    (web.session_stats_by_host, web.SESSION_STATS_BY_HOST_SQL),
    (web.web_events_typed_load, web.WEB_EVENTS_TYPED_LOAD_SQL),
    (web.events_with_devices, web.EVENTS_WITH_DEVICES_SQL),
    (web.events_cached_fanout, web.EVENTS_CACHED_FANOUT_SQL),
    (players.players_cumulate_season, players.PLAYERS_CUMULATIVE_SNAPSHOT_SQL),
    (players.players_backfill, players.PLAYERS_BACKFILL_SQL),
    (players.players_scd_backfill, players.PLAYERS_SCD_BACKFILL_SQL),
    (players.players_scd_generation, players.PLAYERS_SCD_GENERATION_SQL),
    (players.players_scd_increment, players.PLAYERS_SCD_GENERATION_SQL),
    (players.player_history_stats, players.PLAYER_HISTORY_STATS_SQL),
    (players.player_stats_map, players.PLAYER_STATS_MAP_SQL),
    (players.player_points_ratio, players.PLAYER_POINTS_RATIO_SQL),
    (players.players_recent_three, players.PLAYERS_RECENT_THREE_SQL),
    (players.player_season_over_season, players.PLAYER_SEASON_OVER_SEASON_SQL),
    (players.player_seasons_unnest, players.PLAYER_SEASONS_UNNEST_SQL),
    (players.player_history_sql_report, players.PLAYER_HISTORY_BY_DRAFT_YEAR_SQL),
    (shop.stage_orders, shop.STAGE_ORDERS_SQL),
    (shop.stage_payments, shop.STAGE_PAYMENTS_SQL),
    (shop.customer_snapshot, shop.CUSTOMER_SNAPSHOT_SQL),
    (shop.dim_customers, shop.DIM_CUSTOMERS_SQL),
    (shop.dim_customers_current, shop.DIM_CUSTOMERS_CURRENT_SQL),
    (shop.fact_orders, shop.FACT_ORDERS_SQL),
    (shop.fact_orders_incremental, shop.FACT_ORDERS_AS_OF_JUNE_30_SQL),
    (shop.agg_orders_daily, shop.AGG_ORDERS_DAILY_SQL),
    (shop.order_metrics_exact, shop.ORDER_METRICS_SQL),
    (shop.shop_warehouse_build, shop.AGG_ORDERS_DAILY_SQL),
    (shop.order_backlog_daily, shop.ORDER_BACKLOG_DAILY_SQL),
    (shop.shop_source_profile, shop.SHOP_SOURCE_PROFILE_SQL),
    (shop.raw_duplicate_check, shop.RAW_DUPLICATE_CHECK_SQL),
    (shop.customer_not_null_check, shop.CUSTOMER_NOT_NULL_CHECK_SQL),
    (shop.accepted_values_check, shop.ACCEPTED_VALUES_CHECK_SQL),
    (shop.relationship_check, shop.RELATIONSHIP_CHECK_SQL),
    (shop.amount_range_check, shop.AMOUNT_RANGE_CHECK_SQL),
    (shop.id_parity_check, shop.ID_PARITY_CHECK_SQL),
    (shop.payment_total_positive_check, shop.PAYMENT_TOTAL_POSITIVE_CHECK_SQL),
    (shop.source_freshness_check, shop.SOURCE_FRESHNESS_CHECK_SQL),
    (shop.fact_orders_contract, shop.FACT_ORDERS_CONTRACT_SQL),
    (shop.fact_orders_test_suite, shop.FACT_ORDERS_TEST_SUITE_SQL),
    (shop.orders_payments_bucket_join, shop.ORDERS_PAYMENTS_BUCKET_JOIN_SQL),
    (shop.orders_per_day, shop.ORDERS_PER_DAY_SQL),
    (shop.sales_by_customer_country, shop.SALES_BY_CUSTOMER_COUNTRY_SQL),
    (web.user_retention_cohorts, web.USER_RETENTION_COHORTS_SQL),
    (web.user_growth_accounting, web.USER_GROWTH_ACCOUNTING_SQL),
    (web.site_daily_report, web.SITE_DAILY_REPORT_SQL),
    (games.game_graph_build, games.GAME_GRAPH_SQL),
    (games.player_vertices, games.PLAYER_VERTICES_SQL),
    (games.game_vertices, games.GAME_VERTICES_SQL),
    (actors.costar_distance, actors.COSTAR_DISTANCE_SQL),
    (actors.actors_backfill, actors.ACTORS_BACKFILL_SQL),
    (stocks.stock_row_count_audit, stocks.STOCK_ROW_COUNT_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, test_data_dir, job, sql):
    # the odd tables carry NULLs, repeated rows and repeated keys
    data_dir = os.path.join(test_data_dir, "odd")
    assert_same_rows(job(spark, data_dir).collect(), duckdb_rows(data_dir, sql))


@pytest.mark.parametrize("job,sql", [
    (players.players_scd_backfill, players.PLAYERS_SCD_BACKFILL_SQL),
    (shop.fact_orders, shop.FACT_ORDERS_SQL),
    (web.sessionize_ip_host, web.SESSIONIZE_IP_HOST_SQL),
    (games.game_details_dedupe, games.GAME_DETAILS_DEDUPE_SQL),
], ids=["players_scd_backfill", "fact_orders", "sessionize_ip_host", "game_details_dedupe"])
def test_matches_reference_sql_at_sf001(spark, test_data_dir, job, sql):
    data_dir = os.path.join(test_data_dir, "sf0.01")
    assert_same_rows(job(spark, data_dir).collect(), duckdb_rows(data_dir, sql))
