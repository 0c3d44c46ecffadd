"""Reference SQL (DuckDB dialect) for the staging rules, used to test the Spark staging.

The SQL is generated from the same column maps as the Spark projection but
states each rule independently in SQL: trim with the space-separator set,
numerals by full-match patterns and decimal casts, timestamps from their
regex fields with explicit calendar checks. It reads the raw tables as
views named after them.
"""

from __future__ import annotations

from eventlake.functions.cleaning import MONTHS, SPACE_SEPARATORS
from eventlake.operators.staging import DETAILS_COLUMNS, FATALITIES_COLUMNS

RUN_TIME_SQL = "TIMESTAMP '2026-01-01 00:00:00'"

_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DMY = r"([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
_MDY = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
_DAMAGE = r"([0-9]+(\.[0-9]*)?|\.[0-9]+)([KMB]?)"
_MONTH_LIST = "[" + ", ".join(f"'{m}'" for m in MONTHS) + "]"


def clean_sql(col: str) -> str:
    return f"nullif(trim(CAST({col} AS VARCHAR), '{SPACE_SEPARATORS}'), '')"


def int_sql(c: str, target: str = "INTEGER") -> str:
    plain = r"[+-]?[0-9]{1,9}" if target == "INTEGER" else r"[+-]?[0-9]{1,18}"
    return (f"CASE WHEN regexp_full_match({c}, '{plain}') THEN TRY_CAST({c} AS {target}) "
            f"WHEN regexp_full_match({c}, '{_NUM}') AND NOT regexp_matches({c}, '[eE][+-]?0*[1-9][0-9]{{3,}}') "
            f"THEN TRY_CAST(round(TRY_CAST({c} AS DECIMAL(38,18)), 0) AS {target}) END")


def double_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{_NUM}') OR regexp_full_match(lower({c}), "
            f"'[+-]?(nan|inf|infinity)') THEN TRY_CAST({c} AS DOUBLE) END")


def _timestamp(y: str, m: str, d: str, h: str, mi: str, s: str) -> str:
    return (f"CASE WHEN {m} BETWEEN 1 AND 12 THEN CASE WHEN {d} BETWEEN 1 AND day(last_day(make_date({y}, {m}, 1))) "
            f"AND {h} <= 23 AND {mi} <= 59 AND {s} <= 59 THEN make_timestamp({y}, {m}, {d}, {h}, {mi}, {s}) END END")


def dmy_sql(c: str, century_from: str | None = None) -> str:
    def g(i: int) -> str:
        return f"TRY_CAST(regexp_extract({c}, '{_DMY}', {i}) AS INTEGER)"
    yy = g(3)
    year = f"(CASE WHEN {yy} >= 69 THEN 1900 + {yy} ELSE 2000 + {yy} END)"
    if century_from is not None:
        year = f"(CASE WHEN {century_from} IS NOT NULL THEN ({century_from} // 10000) * 100 + {yy} ELSE {year} END)"
    month = f"list_position({_MONTH_LIST}, upper(regexp_extract({c}, '{_DMY}', 2)))"
    return (f"CASE WHEN regexp_full_match({c}, '{_DMY}') THEN "
            f"{_timestamp(year, month, g(1), g(4), g(5), g(6))} END")


def mdy_sql(c: str) -> str:
    def g(i: int) -> str:
        return f"TRY_CAST(regexp_extract({c}, '{_MDY}', {i}) AS INTEGER)"
    return (f"CASE WHEN regexp_full_match({c}, '{_MDY}') THEN "
            f"{_timestamp(g(3), g(1), g(2), g(4), g(5), g(6))} END")


def damage_sql(c: str) -> str:
    unit = f"regexp_extract({c}, '{_DAMAGE}$', 3)"
    number = f"TRY_CAST(regexp_extract({c}, '^{_DAMAGE}$', 1) AS DECIMAL(30,10))"
    scale = f"(CASE {unit} WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 WHEN 'B' THEN 1000000000 ELSE 1 END)"
    return f"CASE WHEN regexp_full_match({c}, '{_DAMAGE}') THEN TRY_CAST({number} * {scale} AS DECIMAL(18,4)) END"


def typed_sql(rule: str, c: str) -> str:
    """The staging rule ``rule`` applied to cleaned text ``c``."""
    return _typed(rule, c)


def _typed(rule: str, c: str) -> str:
    return {
        "int": lambda: int_sql(c, "INTEGER"),
        "bigint": lambda: int_sql(c, "BIGINT"),
        "double": lambda: double_sql(c),
        "text": lambda: c,
        "hhmm": lambda: f"lpad({c}, 4, '0')",
        "dmy": lambda: dmy_sql(c),
        "mdy": lambda: mdy_sql(c),
    }[rule]()


def stage_sql(columns: list[tuple[str, str, str]], table: str, keep: tuple[str, ...] = ()) -> str:
    """SELECT that stages ``table`` by ``columns``; ``keep`` raw columns follow the stamp."""
    cleaned = ", ".join(f"{clean_sql(raw)} AS c{i}" for i, (_, raw, _) in enumerate(columns))
    kept = "".join(f", {k}" for k in keep)
    typed = ", ".join(f"{_typed(rule, f'c{i}')} AS {out}" for i, (out, _, rule) in enumerate(columns))
    return (f"SELECT {typed}, {RUN_TIME_SQL} AS etl_inserted_at{kept} "
            f"FROM (SELECT {cleaned}{kept} FROM {table})")


# Staged details and fatalities, one row per raw row.
STAGE_DETAILS_SQL = stage_sql(DETAILS_COLUMNS, "storm_details_raw")
STAGE_FATALITIES_SQL = stage_sql(FATALITIES_COLUMNS, "storm_fatalities_raw")
# Staged details carrying their raw file name, for curation.
STAGED_DETAILS_WITH_FILE_SQL = stage_sql(DETAILS_COLUMNS, "storm_details_raw", keep=("src_file",))

# Details timestamps with the century taken from the year-month.
STAGE_DETAILS_CENTURY_FROM_SQL = (
    "SELECT event_id, begin_yearmonth, "
    f"{dmy_sql('cb', 'begin_yearmonth')} AS begin_date_time, end_yearmonth, "
    f"{dmy_sql('ce', 'end_yearmonth')} AS end_date_time FROM ("
    f"SELECT {int_sql(clean_sql('EVENT_ID'), 'BIGINT')} AS event_id, "
    f"{int_sql(clean_sql('BEGIN_YEARMONTH'))} AS begin_yearmonth, {clean_sql('BEGIN_DATE_TIME')} AS cb, "
    f"{int_sql(clean_sql('END_YEARMONTH'))} AS end_yearmonth, {clean_sql('END_DATE_TIME')} AS ce "
    "FROM storm_details_raw)")


def curated_events_sql(columns: tuple[str, ...] | list[str]) -> str:
    """One row per event id: the record from the newest file (ties: greater file name, then greater ``columns``)."""
    ties = ", ".join(f"s.{c} DESC NULLS LAST" for c in columns)
    return (f"SELECT * EXCLUDE (rn, etl_inserted_at, created_at) FROM (SELECT s.*, h.created_at, row_number() OVER ("
            f"PARTITION BY s.event_id ORDER BY h.created_at DESC NULLS LAST, s.src_file DESC, {ties}) AS rn "
            f"FROM ({STAGED_DETAILS_WITH_FILE_SQL}) s LEFT JOIN raw_file_headers h USING (src_file) "
            "WHERE s.event_id IS NOT NULL) WHERE rn = 1")


CURATED_EVENTS_SQL = curated_events_sql([out for out, _, _ in DETAILS_COLUMNS if out != "event_id"])


def parse_failures_sql(columns: list[tuple[str, str, str]], table: str, dataset: str) -> str:
    """Per typed column: non-blank raw values and how many of them failed to parse."""
    typed = [(i, c) for i, c in enumerate(columns) if c[2] in ("int", "bigint", "double", "dmy", "mdy")]
    inner = ", ".join(f"{clean_sql(raw)} AS c{i}" for i, (_, raw, _) in typed)
    middle = ", ".join(f"c{i}, {_typed(rule, f'c{i}')} AS t{i}" for i, (_, _, rule) in typed)
    parts = [f"SELECT '{dataset}' AS dataset, '{out}' AS column_name, "
             f"count(*) FILTER (WHERE c{i} IS NOT NULL) AS non_blank, "
             f"count(*) FILTER (WHERE c{i} IS NOT NULL AND t{i} IS NULL) AS failures FROM typed"
             for i, (out, _, _) in typed]
    return (f"WITH typed AS (SELECT {middle} FROM (SELECT {inner} FROM {table})) "
            + " UNION ALL ".join(parts))
