"""Fragments of DuckDB SQL shared by the statements that state what the jobs return.

Each job module states what some of its jobs return as plain SQL over views
named like the landed tables; these helpers spell the parsing rules once.
"""

from __future__ import annotations


def trimmed(col: str) -> str:
    """Text with surrounding white space removed."""
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def plain_number(col: str) -> str:
    """Text that is a plain decimal number after trimming, as a double; else null."""
    t = trimmed(col)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def nan_null(col: str) -> str:
    """A double with NaN read as null."""
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


def no_sentinel(col: str) -> str:
    """A nightly rate with the 9999 sentinel and NaN read as null."""
    return f"(CASE WHEN {col} = 9999 OR isnan({col}) THEN NULL ELSE {col} END)"


def exact_sum(col: str) -> str:
    """Sum of a money column in decimal arithmetic, as a double."""
    return f"SUM(({col})::DECIMAL(24,6))::DOUBLE"


def exact_mean(col: str, window: str = "") -> str:
    """Mean from an exact sum divided once by the count."""
    over = f" OVER {window}" if window else ""
    return f"(SUM(({col})::DECIMAL(24,6)){over}::DOUBLE / COUNT({col}){over})"


def ratio(num: str, den: str) -> str:
    """``num / den`` as a double; null for a zero or null denominator."""
    return f"(({num})::DOUBLE / NULLIF(({den})::DOUBLE, 0))"


def period_date(col: str) -> str:
    """A comp-set period in any of its three layouts, as a date."""
    t = trimmed(col)
    return (
        f"COALESCE(try_strptime({t}, '%Y-%m-%d'), try_strptime({t}, '%m/%d/%Y'), "
        f"try_strptime({t}, '%d-%b-%Y'))::DATE"
    )


def cancel_instant(col: str) -> str:
    """A cancellation text ``yyyy-MM-dd HH:mm:ss[.ffffff]`` as a timestamp; else null."""
    t = trimmed(col)
    return f"COALESCE(try_strptime({t}, '%Y-%m-%d %H:%M:%S'), try_strptime({t}, '%Y-%m-%d %H:%M:%S.%f'))"


ROLLUP_INTEGERS = [
    ("total_physical_rooms_by_room_type", "total_physical_rooms"),
    ("ooo_rooms", "ooo_rooms"),
    ("cancelled_rooms", "cancelled_rooms"),
    ("day_use_rooms", "day_use_rooms"),
    ("no_show_rooms", "no_show_rooms"),
    ("deduct_individual_rooms", "deduct_individual_rooms"),
    ("deduct_group_rooms", "deduct_group_rooms"),
    ("room_nights", "room_nights"),
]
ROLLUP_MONEY = ["room_revenue", "food_revenue", "other_revenue", "total_revenue"]


def daily_rollup_select() -> str:
    ints = [f"COALESCE(SUM({s}), 0)::BIGINT AS {d}" for s, d in ROLLUP_INTEGERS]
    money = [f"COALESCE({exact_sum(nan_null(c))}, 0) AS {c}" for c in ROLLUP_MONEY]
    return (
        "SELECT property_id, business_date, " + ", ".join(ints + money)
        + " FROM room_type_stats WHERE business_date IS NOT NULL GROUP BY property_id, business_date"
    )


def daily_kpis_select() -> str:
    return (
        "SELECT property_id, business_date, "
        "(total_physical_rooms - ooo_rooms)::BIGINT AS available_rooms, room_nights, room_revenue, total_revenue, "
        f"round_even({ratio('room_nights', 'total_physical_rooms - ooo_rooms')}, 4) AS occupancy_rate, "
        f"round_even({ratio('room_revenue', 'room_nights')}, 2) AS adr, "
        f"round_even({ratio('room_revenue', 'total_physical_rooms - ooo_rooms')}, 2) AS revpar "
        f"FROM ({daily_rollup_select()})"
    )


def clean_bookings_select() -> str:
    c = cancel_instant("cancel_date")
    return (
        "SELECT confirmation_number, property_id, created_date, "
        f"{c} AS cancel_date, arrival_date, departure_date, {c} IS NOT NULL AS is_cancelled, "
        "room_type, rate_code, adults, booked_rate, print_rate_y_n, guest_note FROM bookings"
    )


def clean_rate_changes_select() -> str:
    rates = ["new_rate", "new_rate_sent", "old_rate", "old_rate_sent"]
    parsed = ", ".join(f"{plain_number(r)} AS {r}" for r in rates)
    empty = " AND ".join(f"{c} IS NULL" for c in ["modified_date", "segment", "rate_codes", *rates])
    return (
        f"SELECT edit_id, property_id, modified_date, segment, rate_codes, {parsed}, "
        f"{plain_number('new_rate')} - {plain_number('old_rate')} AS rate_change, report_file, row_number "
        f"FROM rate_edits WHERE NOT ({empty})"
    )


COMPSET_MEASURES = ["demand", "supply", "revenue", "comp_set_demand", "comp_set_supply", "comp_set_revenue"]


def compset_days_select() -> str:
    """One row per property and parsed day; rows sharing a day are copies, so any one serves."""
    measures = ", ".join(f"any_value({m}) AS {m}" for m in COMPSET_MEASURES)
    return (
        f"SELECT property_id, {period_date('period')} AS business_date, {measures} "
        "FROM compset_reports GROUP BY ALL"
    )


def backfill_select(start: str = "2024-01-01") -> str:
    measures = ", ".join(f"u.{m}" for m in COMPSET_MEASURES)
    return (
        f"WITH u AS ({compset_days_select()}), "
        f"f AS (SELECT property_id, min(business_date) AS first_day FROM u GROUP BY property_id "
        f"HAVING min(business_date) > DATE '{start}'), "
        f"g AS (SELECT property_id, unnest(generate_series(DATE '{start}', first_day - 1, INTERVAL 1 DAY))::DATE "
        f"AS business_date FROM f) "
        f"SELECT g.property_id, g.business_date, u.business_date AS source_date, {measures} FROM g "
        "JOIN u ON u.property_id = g.property_id AND u.business_date = (g.business_date + INTERVAL 1 YEAR)::DATE"
    )


def compset_metrics(source: str) -> str:
    kpis = (
        f"round_even({ratio('demand', 'supply')}, 4) AS str_occ, "
        f"round_even({ratio('revenue', 'demand')}, 2) AS str_adr, "
        f"round_even({ratio('revenue', 'supply')}, 2) AS str_revpar, "
        f"round_even({ratio('comp_set_demand', 'comp_set_supply')}, 4) AS comp_occ, "
        f"round_even({ratio('comp_set_revenue', 'comp_set_demand')}, 2) AS comp_adr, "
        f"round_even({ratio('comp_set_revenue', 'comp_set_supply')}, 2) AS comp_revpar"
    )
    return (
        f"SELECT *, round_even({ratio('str_occ', 'comp_occ')} * 100, 2) AS mpi, "
        f"round_even({ratio('str_adr', 'comp_adr')} * 100, 2) AS ari, "
        f"round_even({ratio('str_revpar', 'comp_revpar')} * 100, 2) AS rgi "
        f"FROM (SELECT *, {kpis} FROM ({source}))"
    )


def clean_compset_select(start: str = "2024-01-01") -> str:
    m = ", ".join(COMPSET_MEASURES)
    filled = f"SELECT property_id, business_date, {m} FROM ({backfill_select(start)})"
    return compset_metrics(f"SELECT property_id, business_date, {m} FROM ({compset_days_select()}) UNION ALL {filled}")


def rate_by_instant_select() -> str:
    """Parsed new rates per property and edit instant; the highest edit id wins a shared instant."""
    return (
        "SELECT property_id, modified_date, arg_max(new_rate, edit_id) AS retail_rate FROM ("
        f"SELECT property_id, modified_date, edit_id, {plain_number('new_rate')} AS new_rate FROM rate_edits) "
        "WHERE modified_date IS NOT NULL AND new_rate IS NOT NULL GROUP BY property_id, modified_date"
    )


def asof_retail_select(days: str) -> str:
    """``days`` (property_id, business_date, ...) with the retail rate in force at midnight."""
    return (
        f"SELECT d.*, e.retail_rate FROM ({days}) d ASOF LEFT JOIN ({rate_by_instant_select()}) e "
        "ON d.property_id = e.property_id AND d.business_date::TIMESTAMP >= e.modified_date"
    )


def scaled_sum(col: str, window: str = "") -> str:
    """Sum of a value with at most six decimals, in exact integer millionths."""
    over = f" OVER {window}" if window else ""
    return f"SUM(CAST(round(({col}) * 1000000) AS HUGEINT)){over}"


def half_even_mean(total: str, count: str, places: int) -> str:
    """``total`` millionths over ``count`` values, rounded half to even to ``places`` decimals.

    The division and the rounding are done on integers, so a mean that lies exactly
    on a tie is rounded to even whatever the summation order.
    """
    num = f"(abs({total}) * {10 ** places})"
    den = f"(({count})::HUGEINT * 1000000)"
    q = f"({num} // {den})"
    r = f"({num} - {q} * {den})"
    up = f"(CASE WHEN 2 * {r} > {den} OR (2 * {r} = {den} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(CASE WHEN ({count}) > 0 THEN sign({total}) * ({q} + {up})::DOUBLE / {10 ** places} END)"


# Guest-survey reports: cells of the report table, matched with regular expressions.

def _cell_text(col: str) -> str:
    out = f"regexp_replace({col}, '<[^>]*>', '', 'g')"
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''")):
        out = f"replace({out}, '{entity}', '{char}')"
    return f"replace({out}, '&amp;', '&')"


def html_cells(row: str) -> str:
    """Cell texts of one table row, a cell with ``colspan=n`` repeated n times."""
    attrs = f"regexp_extract_all({row}, '(?is)<t[hd]\\b([^>]*)>(.*?)</t[hd]>', 1)"
    texts = f"regexp_extract_all({row}, '(?is)<t[hd]\\b([^>]*)>(.*?)</t[hd]>', 2)"
    span = "greatest(coalesce(TRY_CAST(nullif(regexp_extract(a[i], '(?i)colspan\\s*=\\s*\"?(\\d+)', 1), '') AS INTEGER), 1), 1)"
    return (
        f"(SELECT flatten(list_transform(range(1, len(a) + 1), lambda i: list_transform(range({span}), lambda k: {_cell_text('t[i]')}))) "
        f"FROM (SELECT {attrs} AS a, {texts} AS t))"
    )


def survey_body_rows_select() -> str:
    """One row per body row of each report: keys, header cells, 0-based position, cells."""
    return (
        "WITH r AS (SELECT report_id, property_id, base_year, is_h2, "
        "regexp_extract_all(regexp_extract(html, '(?is)<table\\b[^>]*>(.*?)</table>', 1), '(?is)<tr\\b[^>]*>(.*?)</tr>', 1) AS rows "
        "FROM survey_reports), "
        "b AS (SELECT report_id, property_id, base_year, is_h2, rows[1] AS head_html, rows[k] AS row_html, (k - 2)::INTEGER AS row_pos "
        "FROM (SELECT *, unnest(range(2, len(rows) + 1)) AS k FROM r)) "
        f"SELECT report_id, property_id, base_year, is_h2, {html_cells('head_html')} AS header, row_pos, "
        f"{html_cells('row_html')} AS cells FROM b"
    )


def survey_kept_rows_select() -> str:
    """Body rows whose first two cells differ after trimming (two missing cells are equal)."""
    return (
        f"SELECT * FROM ({survey_body_rows_select()}) "
        f"WHERE {trimmed('cells[1]')} IS DISTINCT FROM {trimmed('cells[2]')}"
    )


def week_start(label: str, base_year: str, is_h2: str) -> str:
    """Date of a ``Week of M/ D`` label in a report of ``base_year`` and half."""
    pattern = "'^Week of\\s*(\\d{1,2})\\s*/\\s*(\\d{1,2})\\s*$'"
    m = f"TRY_CAST(regexp_extract({label}, {pattern}, 1) AS INTEGER)"
    d = f"TRY_CAST(regexp_extract({label}, {pattern}, 2) AS INTEGER)"
    y = f"({base_year} - CASE WHEN NOT {is_h2} AND {m} >= 7 THEN 1 ELSE 0 END)"
    text = f"printf('%04d-%02d-%02d', {y}, {m}, {d})"
    return f"(CASE WHEN regexp_full_match({label}, {pattern}) THEN try_strptime({text}, '%Y-%m-%d')::DATE END)"


def survey_long_select() -> str:
    """One row per kept body row and ``Week of`` column, with metric, score and column position."""
    return (
        "SELECT report_id, property_id, base_year, is_h2, row_pos, (j - 1)::INTEGER AS col_pos, header[j] AS week_label, "
        f"{trimmed('cells[1]')} AS metric, {plain_number('cells[j]')} AS score "
        f"FROM (SELECT *, unnest(range(1, len(header) + 1)) AS j FROM ({survey_kept_rows_select()})) "
        "WHERE starts_with(header[j], 'Week of')"
    )


def clean_surveys_select() -> str:
    """First score per property, week and metric by report, row and column."""
    return (
        "SELECT property_id, week_date, metric, score FROM (SELECT *, row_number() OVER "
        "(PARTITION BY property_id, week_date, metric ORDER BY report_id, row_pos, col_pos) AS rn FROM "
        f"(SELECT *, {week_start('week_label', 'base_year', 'is_h2')} AS week_date FROM ({survey_long_select()})) "
        "WHERE week_date IS NOT NULL) WHERE rn = 1"
    )
