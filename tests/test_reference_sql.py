"""Every analysis with reference SQL returns the same rows as that SQL run by DuckDB."""

import os

import pytest

from crimelens.plans import arrests, calendar, categories, maps, quality, records, sketches
from crimelens.streaming import jobs as streaming
from tests.helpers import duck, rows_of, sql_rows

PAIRS = {
    "incident_scan": (categories.incident_scan, categories.INCIDENT_SCAN_SQL),
    "date_time_columns": (categories.date_time_columns, categories.DATE_TIME_COLUMNS_SQL),
    "category_counts": (categories.category_counts, categories.CATEGORY_COUNTS_SQL),
    "top_categories": (categories.top_categories, categories.TOP_CATEGORIES_SQL),
    "resolution_counts": (categories.resolution_counts, categories.RESOLUTION_COUNTS_SQL),
    "district_category_counts": (categories.district_category_counts, categories.DISTRICT_CATEGORY_COUNTS_SQL),
    "drug_by_district": (categories.drug_by_district, categories.DRUG_BY_DISTRICT_SQL),
    "district_crosstab": (categories.district_crosstab, categories.DISTRICT_CROSSTAB_SQL),
    "district_crosstab_sql": (categories.district_crosstab_sql, categories.DISTRICT_CROSSTAB_SQL_SQL),
    "frequency_tiers": (categories.frequency_tiers, categories.FREQUENCY_TIERS_SQL),
    "distinct_incidents_by_category": (categories.distinct_incidents_by_category,
                                       categories.DISTINCT_INCIDENTS_BY_CATEGORY_SQL),
    "top_addresses": (categories.top_addresses, categories.TOP_ADDRESSES_SQL),
    "offense_pairs": (categories.offense_pairs, categories.OFFENSE_PAIRS_SQL),
    "chi_square_district_category": (categories.chi_square_district_category,
                                     categories.CHI_SQUARE_DISTRICT_CATEGORY_SQL),
    "arrest_labels": (arrests.arrest_labels, arrests.ARREST_LABELS_SQL),
    "arrest_counts": (arrests.arrest_counts, arrests.ARREST_COUNTS_SQL),
    "arrest_shares": (arrests.arrest_shares, arrests.ARREST_SHARES_SQL),
    "arrest_shares_high": (arrests.arrest_shares_high, arrests.ARREST_SHARES_HIGH_SQL),
    "arrest_shares_low": (arrests.arrest_shares_low, arrests.ARREST_SHARES_LOW_SQL),
    "arrest_shares_sex_offenses": (arrests.arrest_shares_sex_offenses, arrests.ARREST_SHARES_SEX_OFFENSES_SQL),
    "outcome_extremes": (arrests.outcome_extremes, arrests.OUTCOME_EXTREMES_SQL),
    "district_arrest_shares": (arrests.district_arrest_shares, arrests.DISTRICT_ARREST_SHARES_SQL),
    "season_arrest_shares": (arrests.season_arrest_shares, arrests.SEASON_ARREST_SHARES_SQL),
    "yearly_arrest_rates": (arrests.yearly_arrest_rates, arrests.YEARLY_ARREST_RATES_SQL),
    "calendar_features": (calendar.calendar_features, calendar.CALENDAR_FEATURES_SQL),
    "season_all": (calendar.season_all, calendar.SEASON_ALL_SQL),
    "season_top": (calendar.season_top, calendar.SEASON_TOP_SQL),
    "season_rare": (calendar.season_rare, calendar.SEASON_RARE_SQL),
    "season_vice_alcohol": (calendar.season_vice_alcohol, calendar.SEASON_VICE_ALCOHOL_SQL),
    "hour_all": (calendar.hour_all, calendar.HOUR_ALL_SQL),
    "hour_top": (calendar.hour_top, calendar.HOUR_TOP_SQL),
    "month_top": (calendar.month_top, calendar.MONTH_TOP_SQL),
    "day_of_month_top": (calendar.day_of_month_top, calendar.DAY_OF_MONTH_TOP_SQL),
    "weekday_top": (calendar.weekday_top, calendar.WEEKDAY_TOP_SQL),
    "weekday_alcohol": (calendar.weekday_alcohol, calendar.WEEKDAY_ALCOHOL_SQL),
    "weekday_vice": (calendar.weekday_vice, calendar.WEEKDAY_VICE_SQL),
    "weekday_hour_counts": (calendar.weekday_hour_counts, calendar.WEEKDAY_HOUR_COUNTS_SQL),
    "monthly_trend": (calendar.monthly_trend, calendar.MONTHLY_TREND_SQL),
    "late_report_counts": (calendar.late_report_counts, calendar.LATE_REPORT_COUNTS_SQL),
    "incident_points": (maps.incident_points, maps.INCIDENT_POINTS_SQL),
    "viewport_incidents": (maps.viewport_incidents, maps.VIEWPORT_INCIDENTS_SQL),
    "drug_density": (maps.drug_density, maps.DRUG_DENSITY_SQL),
    "suspicious_density": (maps.suspicious_density, maps.SUSPICIOUS_DENSITY_SQL),
    "category_density": (maps.category_density, maps.CATEGORY_DENSITY_SQL),
    "hot_cells": (maps.hot_cells, maps.HOT_CELLS_SQL),
    "neighborhood_boundaries": (maps.neighborhood_boundaries, maps.NEIGHBORHOOD_BOUNDARIES_SQL),
    "neighborhood_outlines": (maps.neighborhood_outlines, maps.NEIGHBORHOOD_OUTLINES_SQL),
    "current_incidents": (records.current_incidents, records.CURRENT_INCIDENTS_SQL),
    "current_category_counts": (records.current_category_counts, records.CURRENT_CATEGORY_COUNTS_SQL),
    "current_arrest_shares": (records.current_arrest_shares, records.CURRENT_ARREST_SHARES_SQL),
    "repeated_rows": (records.repeated_rows, records.REPEATED_ROWS_SQL),
    "resolution_changes": (records.resolution_changes, records.RESOLUTION_CHANGES_SQL),
    "validate_incidents": (quality.validate_incidents, quality.VALIDATE_INCIDENTS_SQL),
    "column_profile": (quality.column_profile, quality.COLUMN_PROFILE_SQL),
    "approx_heavy_addresses": (sketches.approx_heavy_addresses, sketches.APPROX_HEAVY_ADDRESSES_SQL),
    "stream_category_counts": (streaming.stream_category_counts, streaming.STREAM_CATEGORY_COUNTS_SQL),
    "stream_arrest_shares": (streaming.stream_arrest_shares, streaming.STREAM_ARREST_SHARES_SQL),
    "stream_daily_district_counts": (streaming.stream_daily_district_counts,
                                     streaming.STREAM_DAILY_DISTRICT_COUNTS_SQL),
    "merge_incident_updates": (streaming.merge_incident_updates, streaming.MERGE_INCIDENT_UPDATES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    fn, sql = PAIRS[name]
    got = fn(spark, folder)
    assert rows_of(got) == sql_rows(duck(folder), sql)
