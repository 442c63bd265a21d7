"""Reference SQL for the preparation queries."""

from __future__ import annotations

from panelcast.queries.tables_sql import (
    BAR_FEATURES,
    DERIVED_COLUMNS_SQL,
    IS_COMPLETE,
    NORMALIZED_BARS,
    finite,
    split_of,
)


def parsed_number(text: str) -> str:
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    number = finite(f"try_cast(trim({text}, ' ') AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({text}, {pattern}) THEN {number} END"


def parsed_date(text: str) -> str:
    """Return SQL that parses ``text`` as a date only if it round-trips in a supported format."""
    trimmed = f"trim({text}, ' ')"
    parse_exprs = [
        f"CASE WHEN strftime(try_strptime({trimmed}, '{fmt}'), '{fmt}') = {trimmed}"
        f" AND NOT starts_with({trimmed}, '0000') THEN try_strptime({trimmed}, '{fmt}') END"
        for fmt in ("%Y-%m-%d", "%Y/%m/%d", "%Y%m%d", "%Y-%m-%d %H:%M:%S")
    ]
    return f"coalesce({', '.join(parse_exprs)})"


def is_blank(text: str) -> str:
    return f"(coalesce(trim({text}, ' '), '') = '')"


_PANEL_ORDER = "stock_code NULLS LAST, date NULLS LAST, bar_id"

CANONICAL_BARS = f"SELECT * FROM {NORMALIZED_BARS}"

ALL_PREPARED_BARS = f"""
    SELECT bar_id, date, stock_code, open, close, high, low, volume, factor, turnover,
           market, industry, size_group, {DERIVED_COLUMNS_SQL}, {split_of()} AS split
    FROM {BAR_FEATURES}
"""

COMPLETE_PREPARED_BARS = f"{ALL_PREPARED_BARS} WHERE {IS_COMPLETE}"

STAGE_SHAPES = f"""
    WITH kept AS ({COMPLETE_PREPARED_BARS})
    SELECT 'raw' AS stage, count(*) AS n_rows, 9 AS n_columns FROM price_bars
    UNION ALL SELECT 'featured', count(*), 25 FROM price_bars
    UNION ALL SELECT 'model', count(*), 25 FROM kept
    UNION ALL SELECT 'train', count(*), 25 FROM kept WHERE split = 'train'
    UNION ALL SELECT 'valid', count(*), 25 FROM kept WHERE split = 'valid'
    UNION ALL SELECT 'test', count(*), 25 FROM kept WHERE split = 'test'
"""

FIRST_PREPARED_BARS = f"""
    SELECT row_number() OVER (ORDER BY {_PANEL_ORDER}) - 1 AS row_index,
           bar_id, date, stock_code, close, {DERIVED_COLUMNS_SQL}
    FROM ({COMPLETE_PREPARED_BARS})
    QUALIFY row_index < 5
"""

PARSE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{field}' AS field, count(*) FILTER (blank) AS n_blank,
           count(*) FILTER (parsed) AS n_parsed,
           count(*) FILTER (NOT blank AND NOT parsed) AS n_unreadable,
           min(line_id) FILTER (NOT blank AND NOT parsed) AS first_bad_line_id
    FROM (SELECT line_id, {is_blank(field)} AS blank, {parse(field)} IS NOT NULL AS parsed
          FROM quote_exports)
    """
    for field, parse in (
        ("trade_date", parsed_date),
        ("close", parsed_number),
        ("volume", parsed_number),
        ("amount", parsed_number),
    )
)

DUPLICATE_KEYS = f"""
    SELECT stock_code, date, count(*) AS n_rows, count(DISTINCT close) AS n_closes,
           min(bar_id) AS first_bar_id, max(bar_id) AS last_bar_id
    FROM {NORMALIZED_BARS}
    WHERE stock_code IS NOT NULL AND date IS NOT NULL
    GROUP BY stock_code, date HAVING count(*) > 1
"""

BAR_SPLITS = f"""
    SELECT bar_id, date, stock_code, {split_of()} AS split
    FROM {NORMALIZED_BARS} WHERE date IS NOT NULL
"""

BAR_POSITIONS = f"""
    SELECT bar_id, stock_code, date, row_number() OVER (ORDER BY {_PANEL_ORDER}) - 1 AS row_index
    FROM {NORMALIZED_BARS}
"""

MERGED_PANEL = f"""
    SELECT stock_code, date, {finite("close")} AS close, {finite("volume")} AS volume,
           {finite("turnover")} AS turnover, industry, market, size_group, source, source_id
    FROM (SELECT *, 'panel' AS source, row_id AS source_id FROM stock_panel
          UNION ALL BY NAME
          SELECT *, 'update' AS source, update_id AS source_id FROM panel_updates)
    WHERE stock_code IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stock_code, date ORDER BY source = 'update' DESC, source_id DESC) = 1
"""
