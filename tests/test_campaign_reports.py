import pytest

from tabprep.plans import campaign_codes, campaign_market, snapshots_sql
from tabprep.plans import campaign_sql as S
from tabprep.plans import campaigns as P
from tests.oracle import assert_same

CASES = [
    (P.prepare_campaigns, S.PREPARED_CAMPAIGNS_SQL, False),
    (P.success_rate_by_country, S.SUCCESS_RATE_BY_COUNTRY_SQL, True),
    (P.campaign_duration_histogram, S.CAMPAIGN_DURATION_HISTOGRAM_SQL, True),
    (P.goal_by_status, S.GOAL_BY_STATUS_SQL, True),
    (P.campaign_preview, S.CAMPAIGN_PREVIEW_SQL, True),
    (P.campaign_shape, S.CAMPAIGN_SHAPE_SQL, False),
    (P.cast_campaign_ints, S.CAST_CAMPAIGN_INTS_SQL, False),
    (P.campaign_time_features, S.CAMPAIGN_TIME_FEATURES_SQL, False),
    (P.repair_country_currency, S.REPAIR_COUNTRY_CURRENCY_SQL, False),
    (P.campaign_fill_defaults, S.CAMPAIGN_FILL_DEFAULTS_SQL, False),
    (P.status_filter_sql, S.STATUS_FILTER_SQL, False),
    (P.final_status_counts, S.FINAL_STATUS_COUNTS_SQL, True),
    (P.country_currency_pairs, S.COUNTRY_CURRENCY_PAIRS_SQL, True),
    (P.repaired_country_currency_pairs, S.REPAIRED_COUNTRY_CURRENCY_PAIRS_SQL, True),
    (P.currency_where_country_missing, S.CURRENCY_WHERE_COUNTRY_MISSING_SQL, True),
    (P.distinct_deadlines, S.DISTINCT_DEADLINES_SQL, False),
    (P.campaign_numeric_summary, S.CAMPAIGN_NUMERIC_SUMMARY_SQL, False),
    (P.campaign_string_summary, S.CAMPAIGN_STRING_SUMMARY_SQL, False),
    (P.campaign_schema_profile, S.CAMPAIGN_SCHEMA_PROFILE_SQL, False),
    (P.campaign_value_counts, S.CAMPAIGN_VALUE_COUNTS_SQL, False),
    (P.keyword_term_counts, S.KEYWORD_TERM_COUNTS_SQL, False),
    (P.desc_quote_repair, S.DESC_QUOTE_REPAIR_SQL, False),
    (P.prepare_campaigns_draft, S.PREPARE_CAMPAIGNS_DRAFT_SQL, False),
    (P.campaign_row_validation, S.CAMPAIGN_ROW_VALIDATION_SQL, False),
    (P.success_rate_by_goal_band, S.SUCCESS_RATE_BY_GOAL_BAND_SQL, True),
    (P.campaign_copy_counts, S.CAMPAIGN_COPY_COUNTS_SQL, False),
    (campaign_codes.campaign_code_repair, S.CAMPAIGN_CODE_REPAIR_SQL, False),
    (campaign_market.campaign_launch_features, snapshots_sql.CAMPAIGN_LAUNCH_FEATURES_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, ordered, scale):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(fn(spark, tables), sql, tables, ordered=ordered)
