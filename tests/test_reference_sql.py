"""Each query with a reference statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from geotrends.plans import archive, lines, networks, regions, statuses
from geotrends.plans.reference_sql import ALL, RUNNING_TERM_COUNTS
from geotrends.sources.tables import stream_table
from geotrends.streaming import alert_positions, line_jobs, status_jobs, trending
from geotrends.streaming.runner import StreamFolders
from tests.compare import diff, duckdb_rows

JOBS = {
    **{name: getattr(statuses, name) for name in [
        "count_rows", "word_count", "resolve_locations", "location_sources", "language_counts", "daily_activity",
        "box_counts", "grid_density", "text_length_stats", "place_counts", "duplicate_deliveries",
        "hourly_hashtag_counts", "hashtag_cooccurrence", "mention_counts", "user_activity", "user_name_changes",
        "top_users", "user_home_region", "top_hashtags_by_cluster", "keyword_daily_trend", "filter_track_terms",
        "ingest_posts", "write_post_envelopes", "preview_posts", "validate_statuses", "user_bursts",
        "approx_top_hashtags", "hourly_top_hashtags", "dedupe_statuses", "region_moves",
        "regional_keyword_spikes", "suggest_watch_terms"]},
    **{name: getattr(archive, name) for name in [
        "post_features", "filter_keyword_hits", "hashtag_stats", "keyword_max", "count_tokens",
        "merge_archive_posts", "archive_duplicate_posts"]},
    **{name: getattr(regions, name) for name in [
        "cluster_summary", "nearest_centre_outliers", "cluster_word_counts", "cluster_legend",
        "regional_top_words_supplied", "regional_word_map", "regional_daily_top_words", "cluster_distinctive_words",
        "regional_top_words_fused", "infer_cluster_unlocated"]},
    "incident_hot_spots": networks.incident_hot_spots,
    "ingest_posts_stream": status_jobs.ingest_posts_stream,
    "stream_region_counts": status_jobs.stream_region_counts,
    "live_alert_positions": alert_positions.live_alert_positions,
    "trending_terms": trending.trending_terms,
    "trending_hashtags": trending.trending_hashtags,
    "parse_status_lines": lines.parse_status_lines,
    "late_lines": lines.late_lines,
    **{name: getattr(line_jobs, name) for name in [
        "stream_parse_status_lines", "stream_language_counts", "stream_dedupe_statuses", "stream_keyword_alerts",
        "stream_hashtag_windows", "stream_trending_windows", "archive_language_stream"]},
}


def test_every_statement_has_a_job():
    assert set(ALL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(ALL))
def test_matches_reference(spark, sf001, name):
    got = JOBS[name](spark, sf001).collect()
    assert not diff(got, duckdb_rows(sf001, ALL[name]))


def test_running_counts_match_reference(spark, sf001):
    folders = StreamFolders(spark, "running_counts")
    trending.start_trending(stream_table(spark, sf001, "status_lines"), folders, keep_all_counts=True)
    got = trending.read_all_counts(spark, folders).collect()
    assert not diff(got, duckdb_rows(sf001, RUNNING_TERM_COUNTS))


@pytest.mark.parametrize("name", ["ingest_posts", "parse_status_lines", "stream_dedupe_statuses", "post_features", "regional_top_words_supplied",
                                  "hashtag_cooccurrence", "user_bursts", "regional_top_words_fused",
                                  "infer_cluster_unlocated", "duplicate_deliveries", "suggest_watch_terms",
                                  "live_alert_positions", "incident_hot_spots"])
def test_matches_reference_on_odd_rows(spark, odd, name):
    got = JOBS[name](spark, odd).collect()
    assert not diff(got, duckdb_rows(odd, ALL[name]))
