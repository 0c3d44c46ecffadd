"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant computes one job's output from the raw tables, registered as
views named after them. The tests run it in DuckDB and compare it with the
Spark job, row for row.
"""

from __future__ import annotations

from eventlake.functions.cleaning import SPACE_SEPARATORS
from eventlake.operators.staging import DETAILS_COLUMNS, FATALITIES_COLUMNS
from eventlake.operators.staging_sql import (
    CURATED_EVENTS_SQL,
    curated_events_sql,
    RUN_TIME_SQL,
    STAGE_DETAILS_CENTURY_FROM_SQL,
    STAGE_DETAILS_SQL,
    STAGE_FATALITIES_SQL,
    clean_sql,
    damage_sql,
    double_sql,
    int_sql,
    parse_failures_sql,
    stage_sql,
    typed_sql,
)
from eventlake.sources.datasets import DETAILS_RAW

_STAGED = f"staged AS ({STAGE_DETAILS_SQL})"
_CURATED = f"curated AS ({CURATED_EVENTS_SQL})"


def _curated(*columns: str) -> str:
    """Curated events whose tied records are ordered by the columns that a query reads."""
    return f"curated AS ({curated_events_sql(columns)})"


_FATAL = f"fat AS ({STAGE_FATALITIES_SQL})"


def _decade(ym: str) -> str:
    return f"CAST(floor(CAST(trunc({ym} / 100) AS INTEGER) / 10) * 10 AS INTEGER)"


def _year(ym: str) -> str:
    return f"CAST(trunc({ym} / 100) AS INTEGER)"


DAMAGE_AMOUNTS_SQL = (
    f"WITH {_STAGED} SELECT event_id, damage_property_raw, {damage_sql('damage_property_raw')} AS damage_property, "
    f"damage_crops_raw, {damage_sql('damage_crops_raw')} AS damage_crops FROM staged")

EVENTS_BY_REGION_SQL = (
    f"WITH {_STAGED} SELECT r.region, {_decade('s.begin_yearmonth')} AS decade, s.event_type, "
    "count(*) AS events, "
    f"CAST(sum({damage_sql('s.damage_property_raw')}) AS DECIMAL(28,4)) AS damage_property, "
    f"CAST(sum({damage_sql('s.damage_crops_raw')}) AS DECIMAL(28,4)) AS damage_crops "
    "FROM staged s LEFT JOIN state_regions r ON upper(s.state) = r.state "
    "WHERE s.event_type IS NOT NULL GROUP BY ALL")

CHECK_NOT_NULL_SQL = (
    f"WITH {_STAGED} SELECT 'not_null' AS check_name, column_name, failures, failures = 0 AS passed FROM ("
    "SELECT 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS failures FROM staged "
    "UNION ALL SELECT 'begin_date_time', count(*) FILTER (WHERE begin_date_time IS NULL) FROM staged "
    "UNION ALL SELECT 'event_type', count(*) FILTER (WHERE event_type IS NULL) FROM staged)")

DAMAGE_BY_STATE_YEAR_SQL = (
    f"WITH {_curated('state', 'event_type', 'begin_yearmonth', 'damage_property_raw', 'damage_crops_raw')}"
    f" SELECT upper(state) AS state, {_year('begin_yearmonth')} AS year, count(*) AS events, "
    f"CAST(sum({damage_sql('damage_property_raw')}) AS DECIMAL(28,4)) AS damage_property, "
    f"CAST(sum({damage_sql('damage_crops_raw')}) AS DECIMAL(28,4)) AS damage_crops FROM curated GROUP BY ALL")

CASUALTIES_BY_EVENT_TYPE_SQL = (
    f"WITH {_curated('state', 'event_type', 'injuries_direct', 'injuries_indirect', 'deaths_direct', 'deaths_indirect')}"
    f" SELECT upper(event_type) AS event_type, count(*) AS events, "
    "CAST(sum(coalesce(injuries_direct, 0)) AS BIGINT) AS injuries_direct, "
    "CAST(sum(coalesce(injuries_indirect, 0)) AS BIGINT) AS injuries_indirect, "
    "CAST(sum(coalesce(deaths_direct, 0)) AS BIGINT) AS deaths_direct, "
    "CAST(sum(coalesce(deaths_indirect, 0)) AS BIGINT) AS deaths_indirect FROM curated GROUP BY ALL")

OFFICE_WORKLOAD_SQL = (
    f"WITH {_curated('wfo', 'begin_yearmonth')} SELECT upper(wfo) AS wfo, {_year('begin_yearmonth')} AS year, count(*) AS events "
    "FROM curated GROUP BY ALL")

GEO_GRID_COUNTS_SQL = (
    f"WITH {_curated('begin_lat', 'begin_lon')} SELECT CAST(floor(begin_lat) AS INTEGER) AS cell_lat, "
    "CAST(floor(begin_lon) AS INTEGER) AS cell_lon, count(*) AS events FROM curated "
    "WHERE begin_lat IS NOT NULL AND begin_lon IS NOT NULL AND NOT isnan(begin_lat) AND NOT isnan(begin_lon) "
    "AND NOT (begin_lat = 0 AND begin_lon = 0) AND begin_lat BETWEEN -90 AND 90 "
    "AND begin_lon BETWEEN -180 AND 180 GROUP BY ALL")

TOP_COSTLIEST_EVENTS_SQL = (
    f"WITH {_curated('state', 'event_type', 'begin_date_time', 'damage_property_raw', 'damage_crops_raw')}"
    f", d AS (SELECT event_id, upper(state) AS state, upper(event_type) AS event_type, "
    f"begin_date_time, CAST(coalesce({damage_sql('damage_property_raw')}, 0) + "
    f"coalesce({damage_sql('damage_crops_raw')}, 0) AS DECIMAL(28,4)) AS total_damage FROM curated) "
    "SELECT CAST(row_number() OVER (ORDER BY total_damage DESC, event_id) AS INTEGER) AS rank, event_id, state, "
    "event_type, begin_date_time, total_damage FROM d ORDER BY total_damage DESC, event_id LIMIT 100")

EPISODE_SUMMARY_SQL = (
    f"WITH {_curated('episode_id', 'state', 'begin_date_time', 'end_date_time', 'damage_property_raw', 'deaths_direct', 'deaths_indirect')}"
    f" SELECT episode_id, count(*) AS events, min(begin_date_time) AS first_begin, "
    "max(end_date_time) AS last_end, count(DISTINCT upper(state)) AS state_count, "
    f"CAST(sum(coalesce({damage_sql('damage_property_raw')}, 0)) AS DECIMAL(28,4)) AS damage_property, "
    "CAST(sum(coalesce(deaths_direct, 0) + coalesce(deaths_indirect, 0)) AS BIGINT) AS deaths "
    "FROM curated WHERE episode_id IS NOT NULL GROUP BY ALL")

TORNADO_SCALE_BY_DECADE_SQL = (
    f"WITH {_curated('event_type', 'tor_f_scale', 'begin_yearmonth', 'tor_length', 'tor_width')}"
    f" SELECT upper(tor_f_scale) AS scale, {_decade('begin_yearmonth')} AS decade, "
    "count(*) AS tornadoes, avg(tor_length) FILTER (WHERE NOT isnan(tor_length)) AS mean_length, "
    "max(tor_width) FILTER (WHERE NOT isnan(tor_width)) AS max_width "
    "FROM curated WHERE upper(event_type) = 'TORNADO' GROUP BY ALL")

FATALITY_FACTS_SQL = (
    f"WITH {_STAGED}, {_FATAL}, ev AS (SELECT event_id, state, event_type, begin_date_time FROM ("
    "SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY state DESC NULLS LAST, "
    "event_type DESC NULLS LAST, begin_date_time DESC NULLS LAST) AS rn FROM staged WHERE event_id IS NOT NULL) "
    "WHERE rn = 1) SELECT f.fatality_id, f.event_id, f.fatality_type, f.fatality_age, f.fatality_sex, "
    "f.fatality_location, f.fatality_date_time, ev.state, ev.event_type, ev.begin_date_time "
    "FROM fat f LEFT JOIN ev USING (event_id)")

FATALITIES_BY_LOCATION_SQL = (
    f"WITH {_FATAL} SELECT fatality_location, fatality_type, count(DISTINCT fatality_id) AS fatalities "
    "FROM fat WHERE fatality_id IS NOT NULL GROUP BY ALL")

ORPHAN_FATALITIES_SQL = (
    f"WITH {_STAGED}, {_FATAL} SELECT fatality_id, event_id, fat_yearmonth, "
    "CASE WHEN event_id IS NULL THEN 'null_event_id' ELSE 'unknown_event' END AS reason FROM fat "
    "WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM staged WHERE event_id IS NOT NULL)")

COORDINATE_QUARANTINE_SQL = (
    f"WITH {_STAGED}, long AS (UNPIVOT (SELECT event_id, begin_lat, begin_lon, end_lat, end_lon FROM staged) "
    "ON begin_lat, begin_lon, end_lat, end_lon INTO NAME column_name VALUE value) "
    "SELECT event_id, column_name, value FROM long WHERE value IS NOT NULL AND (isnan(value) OR value = 0 OR "
    "(column_name LIKE '%_lat' AND (value < -90 OR value > 90)) OR "
    "(column_name LIKE '%_lon' AND (value < -180 OR value > 180)))")

TRACKER_PENDING_SQL = "SELECT file_name, url, source_name FROM file_tracker_state WHERE downloaded = false"

TRACKER_STATUS_SUMMARY_SQL = (
    "SELECT source_name, count(*) AS rows, count(DISTINCT file_name) AS files, "
    "count(*) FILTER (WHERE downloaded) AS downloaded, count(*) FILTER (WHERE NOT downloaded) AS pending, "
    "count(*) FILTER (WHERE downloaded IS NULL) AS unknown, max(date_downloaded) AS last_download "
    "FROM file_tracker_state GROUP BY ALL")

CHECK_MIN_ROWS_SQL = (
    "SELECT dataset, row_count, CAST(1 AS BIGINT) AS min_rows, row_count >= 1 AS passed FROM ("
    "SELECT 'details' AS dataset, count(*) AS row_count FROM storm_details_raw UNION ALL "
    "SELECT 'fatalities', count(*) FROM storm_fatalities_raw UNION ALL "
    "SELECT 'locations', count(*) FROM storm_locations_raw)")

EVENT_TYPE_VARIANTS_SQL = (
    f"SELECT EVENT_TYPE AS spelling, any_value(upper({clean_sql('EVENT_TYPE')})) AS type_key, "
    f"count(*) AS records FROM storm_details_raw WHERE {clean_sql('EVENT_TYPE')} IS NOT NULL GROUP BY EVENT_TYPE")



def _region_events(*columns: str) -> str:
    return (f"{_curated(*columns)}, ce AS (SELECT c.*, r.region FROM curated c "
            "LEFT JOIN state_regions r ON upper(c.state) = r.state)")


_REGION_YEARS = (f"{_region_events('state', 'begin_yearmonth')}, ry AS (SELECT region, {_year('begin_yearmonth')} AS year, count(*) AS events "
                 f"FROM ce WHERE region IS NOT NULL AND {_year('begin_yearmonth')} IS NOT NULL GROUP BY ALL)")

FATALITIES_BY_AGE_SEX_SQL = (
    f"WITH {_FATAL}, one AS (SELECT fatality_id, arg_max(fatality_age, (fatality_age IS NOT NULL, fatality_age, "
    "fatality_sex IS NOT NULL, fatality_sex)) AS age, arg_max(fatality_sex, (fatality_age IS NOT NULL, "
    "fatality_age, fatality_sex IS NOT NULL, fatality_sex)) AS sex FROM fat WHERE fatality_id IS NOT NULL "
    "GROUP BY fatality_id) SELECT CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age >= 90 THEN '90+' "
    "ELSE CAST(CAST(floor(age / 10) * 10 AS INTEGER) AS VARCHAR) || '-' || "
    "CAST(CAST(floor(age / 10) * 10 + 9 AS INTEGER) AS VARCHAR) END AS age_band, "
    "CASE WHEN upper(sex) IN ('M', 'F') THEN upper(sex) ELSE 'U' END AS sex, count(*) AS fatalities "
    "FROM one GROUP BY ALL")

DEATHS_RECONCILIATION_SQL = (
    f"WITH {_curated('deaths_direct', 'deaths_indirect')}, {_FATAL}, rec AS (SELECT event_id, "
    "count(DISTINCT fatality_id) FILTER (WHERE fatality_type = 'D') AS d, "
    "count(DISTINCT fatality_id) FILTER (WHERE fatality_type = 'I') AS i FROM fat "
    "WHERE event_id IS NOT NULL GROUP BY event_id), j AS (SELECT c.event_id, "
    "CAST(coalesce(c.deaths_direct, 0) AS BIGINT) AS reported_direct, CAST(coalesce(rec.d, 0) AS BIGINT) "
    "AS recorded_direct, CAST(coalesce(c.deaths_indirect, 0) AS BIGINT) AS reported_indirect, "
    "CAST(coalesce(rec.i, 0) AS BIGINT) AS recorded_indirect FROM curated c LEFT JOIN rec USING (event_id)) "
    "SELECT * FROM j WHERE reported_direct <> recorded_direct OR reported_indirect <> recorded_indirect")

ZONE_HOTSPOTS_SQL = (
    f"WITH {_curated('state', 'cz_type', 'cz_fips', 'cz_name')}, z AS (SELECT upper(state) AS state, cz_type, cz_fips, upper(cz_name) AS cz_name, "
    "count(*) AS events FROM curated WHERE state IS NOT NULL AND cz_fips IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY events DESC, cz_fips ASC NULLS FIRST, "
    "cz_type ASC NULLS FIRST, cz_name ASC NULLS FIRST) AS INTEGER) AS rank FROM z) "
    "SELECT state, rank, cz_type, cz_fips, cz_name, events FROM r WHERE rank <= 10")

REGION_YEAR_OVER_YEAR_SQL = (
    f"WITH {_REGION_YEARS} SELECT a.region, a.year, a.events, b.events AS prev_events, "
    "100.0 * (a.events - b.events) / b.events AS change_pct FROM ry a "
    "LEFT JOIN ry b ON a.region = b.region AND b.year = a.year - 1")

REGION_ROLLING_DECADE_SQL = (
    f"WITH {_REGION_YEARS} SELECT region, year, events, sum(events) OVER (PARTITION BY region ORDER BY year "
    "RANGE BETWEEN 9 PRECEDING AND CURRENT ROW) / 10.0 AS rolling_avg FROM ry")

YEARLY_ANOMALIES_BY_REGION_SQL = (
    f"WITH {_REGION_YEARS}, s AS (SELECT *, avg(events) OVER w AS m, stddev_samp(events) OVER w AS sd, "
    "count(*) OVER w AS n FROM ry WINDOW w AS (PARTITION BY region)) SELECT region, year, events, "
    "CASE WHEN n >= 2 AND sd <> 0 THEN (events - m) / sd END AS z FROM s")

EVENT_TYPE_RANK_IN_REGION_SQL = (
    f"WITH {_region_events('state', 'event_type')}, t AS (SELECT region, upper(event_type) AS event_type, count(*) AS events FROM ce "
    "WHERE event_type IS NOT NULL GROUP BY ALL) SELECT region, event_type, events, "
    "CAST(rank() OVER (PARTITION BY region ORDER BY events DESC) AS INTEGER) AS rank FROM t")

CUMULATIVE_DAMAGE_BY_STATE_SQL = (
    f"WITH {_curated('state', 'begin_yearmonth', 'damage_property_raw')}, y AS (SELECT upper(state) AS state, {_year('begin_yearmonth')} AS year, "
    f"CAST(sum(coalesce({damage_sql('damage_property_raw')}, 0)) AS DECIMAL(28,4)) AS damage FROM curated "
    f"WHERE state IS NOT NULL AND {_year('begin_yearmonth')} IS NOT NULL GROUP BY ALL) "
    "SELECT state, year, damage, CAST(sum(damage) OVER (PARTITION BY state ORDER BY year) AS DECIMAL(28,4)) "
    "AS cumulative FROM y")

DAMAGE_ROLLUP_REGION_STATE_SQL = (
    f"WITH {_region_events('state', 'damage_property_raw')}, d AS (SELECT region, upper(state) AS state, "
    f"coalesce({damage_sql('damage_property_raw')}, 0) AS dmg FROM ce) "
    "SELECT CASE grouping(region, state) WHEN 0 THEN 'state' WHEN 1 THEN 'region' ELSE 'all' END AS level, "
    "region, state, count(*) AS events, CAST(sum(dmg) AS DECIMAL(28,4)) AS damage FROM d "
    "GROUP BY ROLLUP (region, state)")

EVENTS_UTC_TIMES_SQL = (
    f"WITH {_curated('cz_timezone', 'begin_date_time', 'end_date_time')}, o AS (SELECT event_id, cz_timezone, begin_date_time, end_date_time, "
    "TRY_CAST(nullif(regexp_extract(trim(cz_timezone), '([+-]?[0-9]+)$', 1), '') AS INTEGER) AS off "
    "FROM curated) SELECT event_id, cz_timezone, begin_date_time, "
    "begin_date_time - to_hours(off) AS begin_utc, end_date_time - to_hours(off) AS end_utc FROM o")

MONTHLY_SEASONALITY_BY_REGION_SQL = (
    f"WITH {_region_events('state', 'begin_yearmonth')}, m AS (SELECT region, CASE WHEN begin_yearmonth % 100 BETWEEN 1 AND 12 "
    "THEN CAST(begin_yearmonth % 100 AS INTEGER) END AS month, count(*) AS events FROM ce GROUP BY ALL) "
    "SELECT region, month, events, events / sum(events) OVER (PARTITION BY region) AS share FROM m")

DEADLIEST_EPISODES_SQL = (
    f"WITH {_curated('episode_id', 'state', 'deaths_direct', 'deaths_indirect')}, e AS (SELECT episode_id, CAST(sum(coalesce(deaths_direct, 0) + coalesce(deaths_indirect, 0)) "
    "AS BIGINT) AS deaths, count(*) AS events, coalesce(list_sort(list_distinct(list(upper(state)) "
    "FILTER (WHERE state IS NOT NULL))), []) AS states FROM curated WHERE episode_id IS NOT NULL "
    "GROUP BY episode_id) "
    "SELECT CAST(row_number() OVER (ORDER BY deaths DESC, episode_id) AS INTEGER) AS rank, episode_id, deaths, "
    "events, states FROM e WHERE deaths > 0 ORDER BY deaths DESC, episode_id LIMIT 50")

EPISODE_DIMENSION_SQL = (
    f"WITH {_curated('episode_id', 'state', 'begin_date_time', 'end_date_time', 'episode_narrative')}"
    f", n AS (SELECT episode_id, episode_narrative, count(*) AS c FROM curated "
    "WHERE episode_id IS NOT NULL AND episode_narrative IS NOT NULL GROUP BY ALL), "
    "best AS (SELECT episode_id, arg_min(episode_narrative, (-c, episode_narrative)) AS episode_narrative "
    "FROM n GROUP BY episode_id), s AS (SELECT episode_id, min(begin_date_time) AS first_begin, "
    "max(end_date_time) AS last_end, count(*) AS events, coalesce(list_sort(list_distinct(list(upper(state)) "
    "FILTER (WHERE state IS NOT NULL))), []) AS states FROM curated WHERE episode_id IS NOT NULL "
    "GROUP BY episode_id) "
    "SELECT s.episode_id, best.episode_narrative, s.first_begin, s.last_end, s.events, s.states "
    "FROM s LEFT JOIN best USING (episode_id)")

EVENT_DURATION_BY_TYPE_SQL = (
    f"WITH {_curated('event_type', 'begin_date_time', 'end_date_time')}, d AS (SELECT upper(event_type) AS event_type, begin_date_time AS b, end_date_time AS e, "
    "CAST(trunc((epoch(end_date_time) - epoch(begin_date_time)) / 60) AS BIGINT) AS minutes FROM curated "
    "WHERE begin_date_time IS NOT NULL AND end_date_time IS NOT NULL) SELECT event_type, count(*) AS events, "
    "avg(minutes) AS mean_minutes, max(minutes) AS max_minutes, count(*) FILTER (WHERE e < b) AS negative "
    "FROM d GROUP BY ALL")

STORM_OUTBREAKS_SQL = (
    f"WITH {_curated('state', 'begin_date_time', 'end_date_time')}, e AS (SELECT upper(state) AS state, event_id, begin_date_time AS b, "
    "greatest(begin_date_time, coalesce(end_date_time, begin_date_time)) AS e FROM curated "
    "WHERE begin_date_time IS NOT NULL AND state IS NOT NULL), p AS (SELECT *, max(e) OVER (PARTITION BY state "
    "ORDER BY b, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM e), "
    "s AS (SELECT *, CAST(sum(CASE WHEN prev IS NULL OR b > prev + INTERVAL 6 HOURS THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY state ORDER BY b, event_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS outbreak_no FROM p) "
    "SELECT state, outbreak_no, min(b) AS first_begin, max(e) AS last_end, count(*) AS events FROM s GROUP BY ALL")

_WHITESPACE_RUN = r"[\s\x0B\p{Z}\x{85}]+"

NARRATIVE_PHRASE_SEARCH_SQL = (
    f"WITH {_curated('state', 'event_type', 'begin_date_time', 'event_narrative', 'episode_narrative')}"
    f", n AS (SELECT event_id, state, event_type, begin_date_time, "
    f"coalesce(contains(regexp_replace(lower(event_narrative), '{_WHITESPACE_RUN}', ' ', 'g'), "
    "'quarter sized hail'), false) AS in_event, "
    f"coalesce(contains(regexp_replace(lower(episode_narrative), '{_WHITESPACE_RUN}', ' ', 'g'), "
    "'quarter sized hail'), false) AS in_episode FROM curated) SELECT * FROM n WHERE in_event OR in_episode")

NARRATIVE_TERM_COUNTS_SQL = (
    f"WITH {_curated('event_type', 'event_narrative')}, w AS (SELECT upper(event_type) AS event_type, "
    "lower(unnest(regexp_extract_all(event_narrative, '\\p{L}{3,}'))) AS term FROM curated "
    "WHERE event_narrative IS NOT NULL AND event_type IS NOT NULL), c AS (SELECT event_type, term, "
    "count(*) AS occurrences FROM w GROUP BY ALL), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY "
    "event_type ORDER BY occurrences DESC, term) AS INTEGER) AS rank FROM c) "
    "SELECT event_type, rank, term, occurrences FROM r WHERE rank <= 20")

_NOW = RUN_TIME_SQL
_LATEST_PAGES = ("(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url, page_no ORDER BY crawled_at DESC, "
                 "crawl_id DESC) AS rn FROM listing_pages) WHERE rn = 1)")
_HREF = """(?is)<a\\s[^>]*?href\\s*=\\s*["']([^"']*)["']"""


def _cell(c: str) -> str:
    text = f"regexp_replace(regexp_replace({c}, '<[^>]*>', '', 'g'), '&nbsp;', ' ', 'g')"
    return f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"


def manifest_sql(pages: str, keep_crawled_at: bool = False) -> str:
    """File rows of the listing pages in ``pages`` that match a directory source."""
    extra = ", n.crawled_at" if keep_crawled_at else ""
    return (
        "WITH trs AS (SELECT crawl_id, url, crawled_at, unnest(regexp_extract_all(html, "
        "'(?is)<tr[^>]*>(.*?)</tr>', 1)) AS tr FROM " + pages + "), "
        "cl AS (SELECT crawl_id, url, crawled_at, regexp_extract_all(tr, '(?is)<td[^>]*>(.*?)</td>', 1) AS cells "
        "FROM trs), "
        "n AS (SELECT crawl_id, url, crawled_at, replace(regexp_extract(cells[1], '" + _HREF.replace("'", "''")
        + "', 1), '&amp;', '&') AS file_name, " + _cell("cells[2]") + " AS mt, " + _cell("cells[3]")
        + " AS st FROM cl WHERE len(cells) >= 4 AND regexp_matches(cells[1], '" + _HREF.replace("'", "''")
        + "')) SELECT n.crawl_id, n.file_name, s.name AS source, s.url || n.file_name AS url, "
        "strptime(n.mt, '%Y-%m-%d %H:%M') AS modified, CASE WHEN regexp_full_match(n.st, '[0-9]+') "
        "THEN coalesce(TRY_CAST(n.st AS BIGINT), 0) ELSE 0 END AS size_bytes" + extra + " FROM n JOIN feed_sources s "
        "ON s.url = n.url AND s.type = 'directory' WHERE length(n.file_name) > 0 AND "
        "starts_with(n.file_name, s.prefix) AND len(list_filter(s.suffixes, lambda x: ends_with(n.file_name, x))) > 0")


LISTING_MANIFEST_SQL = manifest_sql("listing_pages")

INGEST_COUNTS_SQL = (
    f"WITH m AS ({manifest_sql(_LATEST_PAGES)}), d AS (SELECT source, count(*) AS n FROM m GROUP BY source), "
    "p AS (SELECT source_name AS source, count(*) AS n FROM file_tracker_state WHERE downloaded = false "
    "GROUP BY source_name) SELECT s.name AS source, coalesce(d.n, 0) AS files_discovered, "
    "coalesce(p.n, 0) AS files_pending FROM feed_sources s LEFT JOIN d ON d.source = s.name "
    "LEFT JOIN p ON p.source = s.name WHERE s.type = 'directory'")

VANISHED_FILES_SQL = (
    f"WITH m AS ({manifest_sql(_LATEST_PAGES)}) SELECT t.file_name, t.source_name, t.last_modified, "
    "t.size_bytes, t.downloaded FROM file_tracker_state t WHERE NOT EXISTS (SELECT 1 FROM m "
    "WHERE m.file_name = t.file_name AND m.source = t.source_name)")

LISTING_VERSION_HISTORY_SQL = (
    f"WITH m AS ({manifest_sql('listing_pages', keep_crawled_at=True)}) SELECT source, file_name, "
    "count(DISTINCT crawl_id) AS crawls, min(crawled_at) AS first_seen, max(crawled_at) AS last_seen, "
    "count(DISTINCT (modified, size_bytes)) AS versions, "
    "arg_max(modified, (crawled_at, crawl_id, modified, size_bytes)) AS latest_modified, "
    "arg_max(size_bytes, (crawled_at, crawl_id, modified, size_bytes)) AS latest_size FROM m GROUP BY ALL")


def upsert_sql(change: str) -> str:
    """The tracker after one discovery over the latest pages, by change rule ``both`` or ``any``."""
    if change == "both":
        changed = "(CAST(t.last_modified AS TIMESTAMP) <> c.modified AND t.size_bytes <> c.size_bytes)"
    else:
        changed = ("(t.last_modified IS DISTINCT FROM CAST(c.modified AS DATE) OR "
                   "t.size_bytes IS DISTINCT FROM c.size_bytes)")
    return (
        f"WITH m AS ({manifest_sql(_LATEST_PAGES)}), c AS (SELECT file_name, source, "
        "arg_max(url, (modified, size_bytes)) AS url, max(modified) AS modified, "
        "arg_max(size_bytes, (modified, size_bytes)) AS size_bytes FROM m GROUP BY ALL), "
        "t AS (SELECT *, true AS in_t FROM file_tracker_state), "
        "j AS (SELECT t.*, c.file_name AS c_file, c.source AS c_source, c.url AS c_url, c.modified, "
        f"c.size_bytes AS c_size, coalesce(t.in_t AND c.file_name IS NOT NULL AND {changed}, false) AS upd "
        "FROM t FULL OUTER JOIN c ON t.file_name = c.file_name AND t.source_name = c.source) "
        "SELECT coalesce(file_name, c_file) AS file_name, CASE WHEN in_t IS NULL THEN c_url ELSE url END AS url, "
        "CASE WHEN in_t IS NULL OR upd THEN CAST(modified AS DATE) ELSE last_modified END AS last_modified, "
        "coalesce(source_name, c_source) AS source_name, "
        "CASE WHEN in_t IS NULL OR upd THEN c_size ELSE size_bytes END AS size_bytes, "
        f"CASE WHEN in_t IS NULL THEN {_NOW} ELSE date_discovered END AS date_discovered, "
        "CASE WHEN in_t IS NULL OR upd THEN false ELSE downloaded END AS downloaded, "
        "CASE WHEN in_t IS NULL THEN NULL ELSE date_downloaded END AS date_downloaded FROM j")


DISCOVER_FILES_SQL = upsert_sql("both")
TRACKER_UPSERT_ANY_SQL = upsert_sql("any")

INIT_TRACKER_SQL = "SELECT * FROM file_tracker_state"
RESET_TRACKER_SQL = "SELECT * FROM file_tracker_state WHERE false"

TRACKER_DUPLICATE_KEYS_SQL = (
    "SELECT file_name, source_name, count(*) AS rows, count(DISTINCT (file_name, url, last_modified, "
    "source_name, size_bytes, date_discovered, downloaded, date_downloaded)) AS distinct_rows, "
    "count(DISTINCT coalesce(CAST(downloaded AS VARCHAR), 'null')) > 1 AS conflicting_downloaded "
    "FROM file_tracker_state GROUP BY ALL HAVING count(*) > 1")

_NAMES = f"list_transform(header, lambda x: upper(trim(x, '{SPACE_SEPARATORS}')))"

CHECK_REQUIRED_COLUMNS_SQL = (
    f"SELECT src_file, dataset, missing_column FROM (SELECT src_file, dataset, unnest(list_filter("
    "CASE dataset WHEN 'fatalities' THEN ['EVENT_ID', 'FATALITY_ID'] ELSE ['EVENT_ID'] END, "
    f"lambda x: NOT list_contains({_NAMES}, x))) AS missing_column FROM raw_file_headers)")

HEADER_DRIFT_REPORT_SQL = (
    f"WITH n AS (SELECT src_file, dataset, len(header) AS column_count, {_NAMES} AS names FROM raw_file_headers), "
    "u AS (SELECT dataset, list_distinct(flatten(list(names))) AS all_names, count(*) AS nf, "
    "arg_min(names, src_file) AS first_names FROM n GROUP BY dataset), "
    "c AS (SELECT dataset, name, count(DISTINCT src_file) AS k FROM (SELECT dataset, src_file, "
    "unnest(names) AS name FROM n) GROUP BY ALL), "
    "cm AS (SELECT c.dataset, list(c.name) AS common FROM c JOIN u USING (dataset) WHERE c.k = u.nf "
    "GROUP BY c.dataset) SELECT n.src_file, n.dataset, CAST(n.column_count AS INTEGER) AS column_count, "
    "list_sort(list_filter(u.all_names, lambda x: NOT list_contains(n.names, x))) AS missing_columns, "
    "list_filter(n.names, lambda x: list_contains(coalesce(cm.common, []), x)) <> "
    "list_filter(u.first_names, lambda x: list_contains(coalesce(cm.common, []), x)) AS reordered "
    "FROM n JOIN u USING (dataset) LEFT JOIN cm USING (dataset)")

COLUMN_PARSE_FAILURES_SQL = (
    parse_failures_sql(DETAILS_COLUMNS, "storm_details_raw", "details") + " UNION ALL "
    + parse_failures_sql(FATALITIES_COLUMNS, "storm_fatalities_raw", "fatalities").replace("WITH typed", "(WITH typed", 1)
    + ")")

QUARANTINE_BAD_DETAILS_SQL = (
    "WITH s AS (" + stage_sql(DETAILS_COLUMNS, "(SELECT *, EVENT_ID AS raw_event_id, BEGIN_DATE_TIME AS "
                              "raw_begin_date_time, EVENT_TYPE AS raw_event_type FROM storm_details_raw)",
                              keep=("src_file", "raw_event_id", "raw_begin_date_time", "raw_event_type"))
    + ") SELECT src_file, raw_event_id, raw_begin_date_time, raw_event_type, list_filter(["
    "CASE WHEN event_id IS NULL THEN 'event_id' END, CASE WHEN begin_date_time IS NULL THEN 'begin_date_time' END, "
    "CASE WHEN event_type IS NULL THEN 'event_type' END], lambda x: x IS NOT NULL) AS failed_columns FROM s "
    "WHERE event_id IS NULL OR begin_date_time IS NULL OR event_type IS NULL")

STATE_FIPS_CONFLICTS_SQL = (
    f"WITH {_STAGED} SELECT r.state, s.state_fips, r.state_fips AS expected_fips, count(*) AS rows "
    "FROM staged s JOIN state_regions r ON upper(s.state) = r.state WHERE s.state_fips IS NOT NULL "
    "AND s.state_fips <> r.state_fips GROUP BY ALL")

_RAW_DETAILS = ", ".join(DETAILS_RAW)

REPUBLISHED_EVENT_IDS_SQL = (
    f"WITH r AS (SELECT {int_sql(clean_sql('EVENT_ID'), 'BIGINT')} AS event_id, src_file, "
    f"({_RAW_DETAILS}) AS rec FROM storm_details_raw) SELECT event_id, count(DISTINCT src_file) AS file_count, "
    "count(*) AS record_count, count(DISTINCT rec) AS distinct_records FROM r WHERE event_id IS NOT NULL "
    "GROUP BY event_id HAVING count(DISTINCT src_file) >= 2")

_CHANGE_COLUMNS = [out for out, _, _ in DETAILS_COLUMNS if out != "event_id"]

REPUBLISHED_CHANGES_SQL = (
    f"WITH {_STAGED}, d AS (SELECT DISTINCT event_id, {', '.join(_CHANGE_COLUMNS)} FROM staged "
    "WHERE event_id IS NOT NULL), m AS (SELECT event_id FROM d GROUP BY event_id HAVING count(*) > 1), "
    "c AS (SELECT d.event_id, " + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _CHANGE_COLUMNS)
    + " FROM d JOIN m USING (event_id)), u AS (SELECT * FROM c UNPIVOT INCLUDE NULLS (value FOR column_name IN ("
    + ", ".join(_CHANGE_COLUMNS) + "))) "
    "SELECT event_id, column_name, count(DISTINCT coalesce(value, chr(0) || 'null')) AS distinct_values "
    "FROM u GROUP BY ALL HAVING count(DISTINCT coalesce(value, chr(0) || 'null')) > 1")

FILE_LINEAGE_COUNTS_SQL = (
    f"WITH r AS (SELECT src_file, 'details' AS dataset, trim(EVENT_ID, '{SPACE_SEPARATORS}') AS eid "
    "FROM storm_details_raw UNION ALL SELECT src_file, 'fatalities', "
    f"trim(EVENT_ID, '{SPACE_SEPARATORS}') FROM storm_fatalities_raw UNION ALL SELECT src_file, 'locations', "
    f"trim(EVENT_ID, '{SPACE_SEPARATORS}') FROM storm_locations_raw), p AS (SELECT src_file, dataset, "
    "count(*) AS records, count(DISTINCT eid) AS d FROM r GROUP BY ALL) SELECT h.src_file, h.dataset, "
    "h.created_at, coalesce(p.records, 0) AS records, coalesce(p.d, 0) AS distinct_event_ids "
    "FROM raw_file_headers h LEFT JOIN p USING (src_file, dataset)")

EVENT_LOCATION_PATHS_SQL = (
    f"WITH t AS (SELECT {int_sql(clean_sql('EVENT_ID'), 'BIGINT')} AS event_id, "
    f"{int_sql(clean_sql('LOCATION_INDEX'))} AS li, {double_sql(clean_sql('LATITUDE'))} AS lat, "
    f"{double_sql(clean_sql('LONGITUDE'))} AS lon FROM storm_locations_raw), "
    "v AS (SELECT * FROM t WHERE event_id IS NOT NULL AND li IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL "
    "AND NOT isnan(lat) AND NOT isnan(lon) AND NOT (lat = 0 AND lon = 0) AND lat BETWEEN -90 AND 90 "
    "AND lon BETWEEN -180 AND 180), p AS (SELECT event_id, li, max({'lat': lat, 'lon': lon}) AS pt FROM v "
    "GROUP BY ALL), q AS (SELECT event_id, li, pt.lat AS lat, pt.lon AS lon, lag(pt.lat) OVER w AS plat, "
    "lag(pt.lon) OVER w AS plon FROM p WINDOW w AS (PARTITION BY event_id ORDER BY li)), "
    "g AS (SELECT *, pow(sin((radians(lat) - radians(plat)) / 2), 2) + cos(radians(plat)) * cos(radians(lat)) "
    "* pow(sin((radians(lon) - radians(plon)) / 2), 2) AS a FROM q) SELECT event_id, count(*) AS points, "
    "min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon, "
    "coalesce(sum(2 * 6371.0088 * asin(sqrt(CASE WHEN a > 1.0 THEN 1.0 ELSE a END))), 0.0) AS path_km "
    "FROM g GROUP BY event_id")

FREQUENT_PLACES_SQL = (
    f"WITH {_STAGED}, p AS (SELECT upper(begin_location) AS place FROM staged WHERE begin_location IS NOT NULL), "
    "c AS (SELECT place, count(*) AS approx_count FROM p GROUP BY place) "
    "SELECT place, approx_count FROM c WHERE approx_count > 0.001 * (SELECT count(*) FROM p)")

def rule_report_sql(rules: tuple[str, ...], expr, value_type: str) -> str:
    """Reference for a typing report: one row per raw value a rule typed."""
    parts = []
    for dataset, table, columns in (("details", "storm_details_raw", DETAILS_COLUMNS),
                                    ("fatalities", "storm_fatalities_raw", FATALITIES_COLUMNS)):
        for _, raw, rule in columns:
            if rule in rules:
                parts.append(f"SELECT '{dataset}' AS dataset, '{raw}' AS column_name, {raw} AS raw, "
                             f"CAST({expr(raw)} AS {value_type}) AS value FROM {table}")
    return " UNION ALL ".join(parts)


def _typed_clean(rule: str):
    def render(raw: str) -> str:
        return typed_sql(rule, clean_sql(raw))
    return render


TRY_INT_SQL = rule_report_sql(("int",), _typed_clean("int"), "INTEGER")
TRY_BIGINT_SQL = rule_report_sql(("bigint",), _typed_clean("bigint"), "BIGINT")
TRY_DOUBLE_SQL = rule_report_sql(("double",), _typed_clean("double"), "DOUBLE")
CLEAN_TEXT_SQL = rule_report_sql(("text",), clean_sql, "VARCHAR")
PAD_HHMM_SQL = rule_report_sql(("hhmm",), _typed_clean("hhmm"), "VARCHAR")
PARSE_DMY_TIMESTAMP_SQL = rule_report_sql(("dmy",), _typed_clean("dmy"), "TIMESTAMP")
PARSE_MDY_TIMESTAMP_SQL = rule_report_sql(("mdy",), _typed_clean("mdy"), "TIMESTAMP")

_ROWS_SQL = (
    "WITH trs AS (SELECT crawl_id, url, unnest(regexp_extract_all(html, '(?is)<tr[^>]*>(.*?)</tr>', 1)) AS tr "
    "FROM listing_pages), cl AS (SELECT crawl_id, url, regexp_extract_all(tr, '(?is)<td[^>]*>(.*?)</td>', 1) "
    "AS cells FROM trs) SELECT crawl_id, url, replace(regexp_extract(cells[1], '" + _HREF.replace("'", "''")
    + "', 1), '&amp;', '&') AS file_name, " + _cell("cells[2]") + " AS modified_text, " + _cell("cells[3]")
    + " AS size_text FROM cl WHERE len(cells) >= 4 AND regexp_matches(cells[1], '" + _HREF.replace("'", "''") + "')")

LISTING_EXTRACT_SQL = _ROWS_SQL
PARSE_LISTING_SIZE_SQL = (
    f"SELECT crawl_id, file_name, size_text, CASE WHEN regexp_full_match(size_text, '[0-9]+') THEN "
    f"coalesce(TRY_CAST(size_text AS BIGINT), 0) ELSE 0 END AS size_bytes FROM ({_ROWS_SQL})")
PARSE_LISTING_TIMESTAMP_SQL = (
    f"SELECT r.crawl_id, r.file_name, s.name AS source, r.modified_text, strptime(r.modified_text, "
    f"'%Y-%m-%d %H:%M') AS modified FROM ({_ROWS_SQL}) r JOIN feed_sources s ON s.url = r.url AND "
    "s.type = 'directory' WHERE length(r.file_name) > 0 AND starts_with(r.file_name, s.prefix) AND "
    "len(list_filter(s.suffixes, lambda x: ends_with(r.file_name, x))) > 0")
LOAD_STAMP_SQL = f"SELECT *, CAST({_NOW} AS TIMESTAMP) AS etl_inserted_at FROM storm_details_raw"

TORNADO_TRACK_CHAINS_SQL = (
    f"WITH RECURSIVE {_curated('event_type', 'episode_id', 'wfo', 'cz_fips', 'tor_other_wfo', 'tor_other_cz_fips')}"
    f", t AS (SELECT event_id, episode_id, upper(trim(wfo)) AS wfo, cz_fips, "
    "upper(trim(tor_other_wfo)) AS o_wfo, tor_other_cz_fips AS o_fips FROM curated "
    "WHERE upper(event_type) = 'TORNADO'), e AS (SELECT a.event_id AS a, b.event_id AS b FROM t a JOIN t b "
    "ON a.episode_id = b.episode_id AND a.o_wfo = b.wfo AND a.o_fips = b.cz_fips), "
    "u AS (SELECT a, b FROM e UNION SELECT b, a FROM e UNION SELECT event_id, event_id FROM t), "
    "reach(src, dst) AS (SELECT a, b FROM u UNION SELECT r.src, u.b FROM reach r JOIN u ON r.dst = u.a), "
    "lab AS (SELECT src AS event_id, min(dst) AS track_id FROM reach GROUP BY src) "
    "SELECT event_id, track_id, count(*) OVER (PARTITION BY track_id) AS segments FROM lab")

FATALITY_RATE_BY_REGION_DECADE_SQL = (
    f"WITH {_region_events('state', 'begin_yearmonth')}, {_FATAL}, k AS (SELECT event_id, region, {_decade('begin_yearmonth')} AS decade "
    "FROM ce), c AS (SELECT region, decade, count(*) AS events FROM k GROUP BY ALL), "
    "f AS (SELECT k.region, k.decade, count(DISTINCT fat.fatality_id) AS fatalities FROM fat JOIN k "
    "USING (event_id) WHERE fat.fatality_id IS NOT NULL GROUP BY ALL) "
    "SELECT c.region, c.decade, c.events, CAST(coalesce(f.fatalities, 0) AS BIGINT) AS fatalities, "
    "coalesce(f.fatalities, 0) * 1000.0 / c.events AS per_1000_events FROM c LEFT JOIN f "
    "ON c.region IS NOT DISTINCT FROM f.region AND c.decade IS NOT DISTINCT FROM f.decade")

EPISODE_TRACK_LENGTHS_SQL = (
    f"WITH {_curated('event_type', 'episode_id', 'wfo', 'cz_fips', 'tor_other_wfo', 'tor_other_cz_fips', 'tor_length', 'tor_width')}"
    f", tor AS (SELECT event_id, episode_id, tor_length, tor_width FROM curated "
    "WHERE upper(event_type) = 'TORNADO' AND episode_id IS NOT NULL), "
    f"tr AS ({TORNADO_TRACK_CHAINS_SQL}), pa AS ({EVENT_LOCATION_PATHS_SQL}) "
    "SELECT tor.episode_id, count(*) AS segments, count(DISTINCT tr.track_id) AS tracks, "
    "sum(tor.tor_length) FILTER (WHERE NOT isnan(tor.tor_length)) AS total_length, "
    "max(tor.tor_width) FILTER (WHERE NOT isnan(tor.tor_width)) AS max_width, "
    "count(pa.path_km) AS located_segments, coalesce(sum(pa.path_km), 0.0) AS path_km "
    "FROM tor LEFT JOIN tr USING (event_id) LEFT JOIN pa USING (event_id) GROUP BY tor.episode_id")

# Query name -> reference SQL.
REFERENCE_SQL = {
    "stage_details": STAGE_DETAILS_SQL,
    "stage_fatalities": STAGE_FATALITIES_SQL,
    "stage_details_century_from": STAGE_DETAILS_CENTURY_FROM_SQL,
    "curate_events_latest": CURATED_EVENTS_SQL,
    "damage_amounts": DAMAGE_AMOUNTS_SQL,
    "events_by_region": EVENTS_BY_REGION_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "damage_by_state_year": DAMAGE_BY_STATE_YEAR_SQL,
    "casualties_by_event_type": CASUALTIES_BY_EVENT_TYPE_SQL,
    "office_workload": OFFICE_WORKLOAD_SQL,
    "geo_grid_counts": GEO_GRID_COUNTS_SQL,
    "top_costliest_events": TOP_COSTLIEST_EVENTS_SQL,
    "episode_summary": EPISODE_SUMMARY_SQL,
    "tornado_scale_by_decade": TORNADO_SCALE_BY_DECADE_SQL,
    "coordinate_quarantine": COORDINATE_QUARANTINE_SQL,
    "tracker_pending": TRACKER_PENDING_SQL,
    "tracker_status_summary": TRACKER_STATUS_SUMMARY_SQL,
    "check_min_rows": CHECK_MIN_ROWS_SQL,
    "event_type_variants": EVENT_TYPE_VARIANTS_SQL,
    "zone_hotspots": ZONE_HOTSPOTS_SQL,
    "region_year_over_year": REGION_YEAR_OVER_YEAR_SQL,
    "region_rolling_decade": REGION_ROLLING_DECADE_SQL,
    "yearly_anomalies_by_region": YEARLY_ANOMALIES_BY_REGION_SQL,
    "event_type_rank_in_region": EVENT_TYPE_RANK_IN_REGION_SQL,
    "cumulative_damage_by_state": CUMULATIVE_DAMAGE_BY_STATE_SQL,
    "damage_rollup_region_state": DAMAGE_ROLLUP_REGION_STATE_SQL,
    "events_utc_times": EVENTS_UTC_TIMES_SQL,
    "monthly_seasonality_by_region": MONTHLY_SEASONALITY_BY_REGION_SQL,
    "deadliest_episodes": DEADLIEST_EPISODES_SQL,
    "episode_dimension": EPISODE_DIMENSION_SQL,
    "event_duration_by_type": EVENT_DURATION_BY_TYPE_SQL,
    "storm_outbreaks": STORM_OUTBREAKS_SQL,
    "narrative_phrase_search": NARRATIVE_PHRASE_SEARCH_SQL,
    "narrative_term_counts": NARRATIVE_TERM_COUNTS_SQL,
    "listing_manifest": LISTING_MANIFEST_SQL,
    "ingest_counts": INGEST_COUNTS_SQL,
    "vanished_files": VANISHED_FILES_SQL,
    "listing_version_history": LISTING_VERSION_HISTORY_SQL,
    "discover_files": DISCOVER_FILES_SQL,
    "tracker_upsert_any": TRACKER_UPSERT_ANY_SQL,
    "init_tracker": INIT_TRACKER_SQL,
    "reset_tracker": RESET_TRACKER_SQL,
    "tracker_duplicate_keys": TRACKER_DUPLICATE_KEYS_SQL,
    "check_required_columns": CHECK_REQUIRED_COLUMNS_SQL,
    "header_drift_report": HEADER_DRIFT_REPORT_SQL,
    "column_parse_failures": COLUMN_PARSE_FAILURES_SQL,
    "quarantine_bad_details": QUARANTINE_BAD_DETAILS_SQL,
    "state_fips_conflicts": STATE_FIPS_CONFLICTS_SQL,
    "republished_event_ids": REPUBLISHED_EVENT_IDS_SQL,
    "republished_changes": REPUBLISHED_CHANGES_SQL,
    "file_lineage_counts": FILE_LINEAGE_COUNTS_SQL,
    "event_location_paths": EVENT_LOCATION_PATHS_SQL,
    "try_int": TRY_INT_SQL,
    "try_bigint": TRY_BIGINT_SQL,
    "try_double": TRY_DOUBLE_SQL,
    "clean_text": CLEAN_TEXT_SQL,
    "pad_hhmm": PAD_HHMM_SQL,
    "parse_dmy_timestamp": PARSE_DMY_TIMESTAMP_SQL,
    "parse_mdy_timestamp": PARSE_MDY_TIMESTAMP_SQL,
    "listing_extract": LISTING_EXTRACT_SQL,
    "parse_listing_size": PARSE_LISTING_SIZE_SQL,
    "parse_listing_timestamp": PARSE_LISTING_TIMESTAMP_SQL,
    "load_stamp": LOAD_STAMP_SQL,
    "staging_view": STAGE_DETAILS_SQL,
    "tornado_track_chains": TORNADO_TRACK_CHAINS_SQL,
    "episode_track_lengths": EPISODE_TRACK_LENGTHS_SQL,
}
