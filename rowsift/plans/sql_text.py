"""DuckDB spellings of the parsing rules, used to write the reference SQL that
tests compare the Spark queries with. Each function returns SQL text for an
expression over the given SQL operand."""

from __future__ import annotations

from rowsift.presets import ROW_CODES

# Python's str.strip() whitespace, as an RE2 class (see functions.parsing).
UNICODE_SPACE = (
    r"[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{UNICODE_SPACE}+|{UNICODE_SPACE}+$', '', 'g')"


def trim_spaces(x: str) -> str:
    return f"regexp_replace({x}, '^ +| +$', '', 'g')"


def blank(x: str) -> str:
    return f"({x} IS NULL OR {trim_spaces(x)} = '')"


def num(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, ' *{NUMBER} *') THEN TRY_CAST(trim({x}) AS DOUBLE) END)"


def day(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END)"


def pre(x: str, cast: str = "DOUBLE") -> str:
    ex = f"nullif(regexp_extract({x}, '^ *({NUMBER})', 1), '')"
    return f"(CASE WHEN {x} IS NOT NULL THEN coalesce(TRY_CAST({ex} AS {cast}), 0) END)"


def ipre(x: str) -> str:
    ex = f"nullif(regexp_extract({x}, '^ *([+-]?[0-9]+)', 1), '')"
    return f"(CASE WHEN {x} IS NOT NULL THEN coalesce(TRY_CAST({ex} AS BIGINT), 0) END)"


def dec(x: str) -> str:
    return pre(x, "DECIMAL(18,4)")


def revenue(q: str, p: str, d: str) -> str:
    """Exact line revenue: multiplying by 0.01 keeps DuckDB in decimals."""
    return f"round({dec(q)} * {dec(p)} * (100 - {dec(d)}) * 0.01, 2)"


def pct(part: str, whole: str, places: int, even: bool = False) -> str:
    """round(100 x part / whole, places) from exact integer arithmetic, half
    up or half to even (DuckDB divides decimals in floating point)."""
    num_ = f"(CAST({part} AS HUGEINT) * {100 * 10 ** places})"
    w = f"nullif(CAST({whole} AS HUGEINT), 0)"
    q, r = f"({num_} // {w})", f"({num_} % {w})"
    if even:
        up = f"(2 * {r} > {w} OR (2 * {r} = {w} AND {q} % 2 = 1))"
    else:
        up = f"(2 * {r} >= {w})"
    return f"(CAST({q} + CASE WHEN {up} THEN 1 ELSE 0 END AS DOUBLE) / {10 ** places})"


def first_digits(x: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({x}, '([0-9]+)', 1), '') AS BIGINT)"


_CRITICAL_CODES = [c for c, s, _ in ROW_CODES if s == "CRITICAL"]


def _row_predicates(local_only: bool) -> list[tuple[str, str]]:
    preds = [
        ("NULL_ORDER_ID", "order_id IS NULL"),
        ("NULL_CUSTOMER_ID", "customer_id IS NULL"),
        ("NULL_EMAIL", "email IS NULL"),
        ("NULL_ORDER_DATE", "order_date IS NULL"),
        ("NULL_UNIT_PRICE", "unit_price IS NULL"),
        ("NULL_QUANTITY", "quantity IS NULL"),
        ("DUPLICATE", "_duplicate"),
        ("INVALID_EMAIL", f"email IS NOT NULL AND NOT regexp_full_match({strip('email')}, "
                          r"'[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')"),
        ("INVALID_PRICE", "_unit_price_num <= 0"),
        ("PRICE_OUTLIER", "_unit_price_num > _threshold"),
        ("INVALID_QTY", "_qty_num IS NULL OR _qty_num <= 0"),
        ("INVALID_PROVINCE", "province IS NOT NULL AND _province_std IS NULL"),
        ("FUTURE_DATE", "_order_dt > DATE '2024-07-01'"),
        ("SHIP_BEFORE_ORDER", "_ship_dt < _order_dt"),
        ("INVALID_DISCOUNT", f"{num('discount_pct')} < 0 OR {num('discount_pct')} > 100"),
        ("WHITESPACE", f"{strip('customer_name')} <> customer_name"),
        ("REF_INTEGRITY", "regexp_full_match(customer_id, 'CUST9[0-9]{4}')"),
    ]
    if local_only:
        preds = [p for p in preds if p[0] not in ("DUPLICATE", "PRICE_OUTLIER")]
    return preds


def flagged_cte(local_only: bool = False) -> str:
    """A WITH clause ending in ``flagged``: raw_orders with shadow columns,
    ``codes`` (list), ``_issues``, ``_severity`` and ``_duplicate``."""
    items = ", ".join(f"CASE WHEN {p} THEN '{c}' END" for c, p in _row_predicates(local_only))
    crit = ", ".join(f"'{c}'" for c in _CRITICAL_CODES)
    return f"""
WITH rowmap AS (
  SELECT DISTINCT alias, canonical FROM province_codes WHERE in_row_rules OR alias = canonical
), base AS (
  SELECT r.*, {num('r.unit_price')} AS _unit_price_num, {num('r.quantity')} AS _qty_num,
         m.canonical AS _province_std, {day('r.order_date')} AS _order_dt, {day('r.ship_date')} AS _ship_dt,
         row_number() OVER (PARTITION BY r.order_id, r.customer_id, r.order_date, r.unit_price, r.quantity
                            ORDER BY r.ingested_at, r.source_file, r.line_no) > 1 AS _duplicate
  FROM raw_orders r LEFT JOIN rowmap m ON m.alias = {strip('r.province')}
), thr AS (
  SELECT 3 * quantile_cont(_unit_price_num, 0.99) AS _threshold FROM base WHERE _unit_price_num IS NOT NULL
), coded AS (
  SELECT b.*, thr._threshold, list_filter([{items}], lambda x: x IS NOT NULL) AS codes FROM base b, thr
), flagged AS (
  SELECT *, array_to_string(codes, '|') AS _issues,
         CASE WHEN list_has_any(codes, [{crit}]) THEN 'CRITICAL'
              WHEN len(list_filter(codes, lambda x: x <> 'WHITESPACE')) > 0 THEN 'WARNING'
              WHEN len(codes) > 0 THEN 'INFO' ELSE '' END AS _severity
  FROM coded
)"""


def codes_values() -> str:
    """A VALUES list (code, severity, check) of the row-flagging codes."""
    return ", ".join(f"('{c}', '{s}', '{k}')" for c, s, k in ROW_CODES)
