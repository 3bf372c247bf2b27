"""Shared DuckDB SQL fragments. They deliberately duplicate the business rules as an independent check."""


def number(column: str, *, finite: bool = False) -> str:
    """Build a SQL expression that parses an amount string as a double."""
    stripped = rf"regexp_replace(replace({column}, ',', ''), '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')"
    pattern = r"(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)"
    parsed = f"CASE WHEN regexp_full_match({stripped}, '{pattern}') THEN TRY_CAST({stripped} AS DOUBLE) END"
    return f"CASE WHEN isfinite({parsed}) THEN {parsed} END" if finite else parsed


def no_nan(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def rentals(*, finite: bool = False) -> str:
    return f"(SELECT *, {number('equipment_rental_payment_month', finite=finite)} AS payment FROM rentals)"


def bills(source: str = "bills", *, finite: bool = False) -> str:
    return f"(SELECT *, {number('bill_amount', finite=finite)} AS amount FROM {source})"


def reportable_units(*, min_payment: int = 25, finite: bool = False) -> str:
    return f"""(
        SELECT r.*, s.segment FROM {rentals(finite=finite)} r
        JOIN product_segments s ON r.product_code IS NOT DISTINCT FROM s.product_code
        WHERE payment >= {min_payment} AND market_place IS NOT NULL AND customer_site_id IS NOT NULL
          AND segment IN ('Seg 1-3', 'Seg 4-6'))"""


def reportable_bills(source: str = "bills") -> str:
    return f"""(
        SELECT b.*, a.age_range_label, {AMOUNT_BAND} AS band FROM {bills(source)} b
        JOIN age_ranges a ON b.age_range_id IS NOT DISTINCT FROM a.age_range_id
        WHERE amount >= 1000 AND province IS NOT NULL AND age_range_label IN ('Adult', 'Child', 'Elderly'))"""


def unit_band(count_expr: str) -> str:
    return f"CASE WHEN {count_expr} <= 2 THEN '1-2' WHEN {count_expr} <= 5 THEN '3-5' ELSE '6 or more' END"


def report(source: str, group_col: str, aliases: tuple[str, str], measures: str) -> str:
    """Build a rollup query over `group_col` and `band` with numbered detail, subtotal and grand total rows."""
    return f"""
        SELECT row_number() OVER (ORDER BY g NULLS LAST, b NULLS LAST) AS line_no,
               coalesce(g, 'Grand Total') AS {aliases[0]}, coalesce(b, 'Total') AS {aliases[1]}, * EXCLUDE (g, b)
        FROM (SELECT {group_col} AS g, band AS b, {measures} FROM {source} GROUP BY ROLLUP ({group_col}, band))"""


AMOUNT_BAND = """CASE WHEN amount BETWEEN 1000 AND 5000 THEN '1.0-5k'
                      WHEN amount BETWEEN 5001 AND 9999 THEN '2.5k-10k' ELSE '3.10k +' END"""

SITE_UNITS = f"""(
    SELECT market_place, customer_site_id, segment, count(*) AS unit_count, {unit_band("count(*)")} AS band
    FROM {reportable_units()} GROUP BY 1, 2, 3)"""

SEGMENT_COUNTS = """count(*) FILTER (segment = 'Seg 1-3') AS Seg_1_3, count(*) FILTER (segment = 'Seg 4-6') AS Seg_4_6,
                    count(*) AS Grand_Total"""

AGE_COUNTS = """count(*) FILTER (age_range_label = 'Adult') AS Adult,
                count(*) FILTER (age_range_label = 'Child') AS Child,
                count(*) FILTER (age_range_label = 'Elderly') AS Elderly, count(*) AS Grand_Total"""

IS_LATEST_SUBMISSION = "row_number() OVER (PARTITION BY bill_id ORDER BY received_at DESC NULLS LAST, row_no DESC) = 1"
