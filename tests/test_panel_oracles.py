"""The clean-panel and training-set jobs against their reference SQL."""

import pytest

from pregao.plans import panel, panel_sql, training, training_sql
from tests.oracle import assert_same, duck

CASES = [
    (panel.ingest_statements, panel_sql.INGEST_STATEMENTS_SQL),
    (panel.ingest_quotes, panel_sql.INGEST_QUOTES_SQL),
    (panel.ingest_index_levels, panel_sql.INGEST_INDEX_LEVELS_SQL),
    (panel.ticker_from_file_name, panel_sql.TICKER_FROM_FILE_NAME_SQL),
    (panel.parse_period_text, panel_sql.PARSE_PERIOD_TEXT_SQL),
    (panel.distinct_quoted_tickers, panel_sql.DISTINCT_QUOTED_TICKERS_SQL),
    (panel.drop_incomplete_tickers, panel_sql.DROP_INCOMPLETE_TICKERS_SQL),
    (panel.conform_to_anchor, panel_sql.CONFORM_TO_ANCHOR_SQL),
    (panel.disambiguate_accounts, panel_sql.DISAMBIGUATE_ACCOUNTS_SQL),
    (panel.statement_panel_cells, panel_sql.STATEMENT_PANEL_CELLS_SQL),
    (panel.attach_prices, panel_sql.ATTACH_PRICES_SQL),
    (panel.panel_with_asof_prices, panel_sql.PANEL_WITH_ASOF_PRICES_SQL),
    (panel.null_profile, panel_sql.NULL_PROFILE_SQL),
    (panel.drop_sparse_accounts, panel_sql.DROP_SPARSE_ACCOUNTS_SQL),
    (panel.build_clean_panel, panel_sql.BUILD_CLEAN_PANEL_SQL),
    (training.pad_index_calendar, training_sql.PAD_INDEX_CALENDAR_SQL),
    (training.index_asof_levels, training_sql.INDEX_ASOF_LEVELS_SQL),
    (training.attach_index, training_sql.ATTACH_INDEX_SQL),
    (training.signed_growth, training_sql.SIGNED_GROWTH_SQL),
    (training.forward_returns, training_sql.FORWARD_RETURNS_SQL),
    (training.excess_return_labels_job, training_sql.EXCESS_RETURN_LABELS_SQL),
    (training.drop_sparse_growth, training_sql.DROP_SPARSE_GROWTH_SQL),
    (training.trim_edges, training_sql.TRIM_EDGES_SQL),
    (training.beat_market_quarters, training_sql.BEAT_MARKET_QUARTERS_SQL),
    (training.build_training_set, training_sql.BUILD_TRAINING_SET_SQL),
    (training.class_distribution, training_sql.CLASS_DISTRIBUTION_SQL),
    (training.latest_snapshot, training_sql.LATEST_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


ANCHOR_FREE = CASES[:7]


@pytest.mark.parametrize("job,sql", ANCHOR_FREE, ids=[c[0].__name__ for c in ANCHOR_FREE])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_panel_fails_when_anchor_is_screened_out(spark, odd_dir):
    # In the odd-rows folder every company has a null in its quotes, so the
    # anchor company does not survive the completeness screen.
    with pytest.raises(ValueError, match="anchor"):
        panel.build_clean_panel(spark, odd_dir)


def test_panel_steps_are_computed_once(spark, sf0001):
    """What several later steps read is stored, so that quotes and statements are not gone through again for each."""
    build = panel.PanelBuild(spark, sf0001)
    for step in (build.complete, build.conformance, build.names, build.pairs, build.priced):
        assert all(build.stages.root in file for file in step.inputFiles())
