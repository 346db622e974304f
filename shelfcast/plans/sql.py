"""Common table expressions shared by the DuckDB versions of the queries."""


def parse_date(expr: str) -> str:
    """Return SQL that parses ``expr`` as a ``yyyy-MM-dd`` date (NULL if invalid)."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'
        THEN try_cast({expr} AS DATE) END"""


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses ``expr`` as a ``yyyy-MM-dd HH:mm:ss`` timestamp (NULL if invalid)."""
    return rf"""CASE
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND {expr} >= '0001'
        THEN try_cast({expr} AS TIMESTAMP) END"""


def demand_class(demand: str, baseline: str) -> str:
    """Return SQL that classifies demand into an alert type using the default thresholds."""
    relative_change = f"({demand} - {baseline}) / {baseline}"
    return f"""CASE WHEN {demand} > 500 THEN 'RESTOCK'
        WHEN {baseline} > 10 AND {relative_change} > 0.30::DOUBLE THEN 'SPIKE'
        WHEN {baseline} > 10 AND {relative_change} < -0.30::DOUBLE THEN 'DROP'
        ELSE 'NORMAL' END"""


KEY_NOT_NULL = "sale_date IS NOT NULL AND store_nbr IS NOT NULL AND family IS NOT NULL"

KEYED = f"keyed AS (SELECT * FROM sales_history WHERE {KEY_NOT_NULL})"

TRAINABLE = f"""trainable AS (
    SELECT * FROM sales_history WHERE {KEY_NOT_NULL} AND isfinite(sales) AND onpromotion IS NOT NULL
)"""

DAILY = f"""daily AS (
    SELECT store_nbr, family, sale_date, sum(sales) AS sales
    FROM sales_history WHERE {KEY_NOT_NULL} AND isfinite(sales) GROUP BY ALL
)"""

PRODUCT_DAILY = """product_daily AS (
    SELECT product_id, store_id, sale_date, sum(sales)::BIGINT AS sales
    FROM product_daily_sales WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)"""

TRAINING = f"""training AS (
    SELECT * FROM (
        SELECT *, avg(sales) OVER (
            PARTITION BY store_nbr, family ORDER BY sale_date, id ROWS 6 PRECEDING
        ) AS moving_avg_7d
        FROM sales_history WHERE sale_date >= DATE '2017-07-01'
    )
    WHERE {KEY_NOT_NULL} AND onpromotion IS NOT NULL AND isfinite(sales) AND isfinite(moving_avg_7d)
)"""

BASELINES = f"""{TRAINING},
baselines AS (
    SELECT store_nbr, family, count(*) AS row_count, max(sale_date) AS last_date,
        max(moving_avg_7d) AS max_ma, last(moving_avg_7d ORDER BY sale_date, id) AS latest_ma
    FROM training GROUP BY store_nbr, family
)"""

FORECASTS = f"""forecasts AS (
    SELECT * REPLACE ({parse_date("forecast_date")} AS forecast_date) FROM stored_forecasts
)"""

CURRENT_FORECASTS = f"""{FORECASTS},
current_forecasts AS (
    SELECT store_nbr, family, forecast_date, predicted_sales FROM forecasts
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(predicted_sales)
    QUALIFY row_number() OVER (
        PARTITION BY store_nbr, family, forecast_date ORDER BY doc_id DESC
    ) = 1
)"""

FORECASTS_WITH_BASELINES = f"""{BASELINES}, {FORECASTS},
compared AS (
    SELECT forecasts.*, max_ma, latest_ma FROM forecasts JOIN baselines USING (store_nbr, family)
    WHERE forecast_date IS NOT NULL AND isfinite(predicted_sales)
)"""

LATEST_REVISIONS = f"""loaded AS (
    SELECT store_nbr, family, sale_date, sales, onpromotion FROM sales_history WHERE {KEY_NOT_NULL}
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family, sale_date ORDER BY id DESC) = 1
),
delivered AS (
    SELECT store_nbr, family, sale_date, sales, onpromotion FROM sales_updates WHERE {KEY_NOT_NULL}
    QUALIFY row_number() OVER (
        PARTITION BY store_nbr, family, sale_date ORDER BY delivered_at DESC, update_id DESC
    ) = 1
),
winners AS (
    SELECT *, 'kept' AS status FROM loaded ANTI JOIN delivered USING (store_nbr, family, sale_date)
    UNION ALL
    SELECT *, 'updated' FROM delivered SEMI JOIN loaded USING (store_nbr, family, sale_date)
    UNION ALL
    SELECT *, 'inserted' FROM delivered ANTI JOIN loaded USING (store_nbr, family, sale_date)
)"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^,"]*)'

CSV_FIELDS = f"""csv_fields AS (
    SELECT line_id, file_name, line,
        regexp_full_match(line, '{",".join([_CSV_FIELD] * 6)}') AS has_six_fields,
        [
            nullif(if(text[1] = '"', replace(text[2:-2], '""', '"'), text), '')
            FOR text IN regexp_extract_all(line || ',', '{_CSV_FIELD},', 1)
        ] AS field
    FROM sales_csv_lines WHERE line NOT IN ('', 'id,date,store_nbr,family,sales,onpromotion')
)"""


def parse_csv_number(expr: str, type_name: str) -> str:
    """Return SQL parsing a CSV field as ``INTEGER``, ``BIGINT`` or ``DOUBLE`` (NULL if invalid)."""
    double_pattern = r"-?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity"
    pattern = double_pattern if type_name == "DOUBLE" else r"-?\d+"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {type_name}), NULL)"


CSV_ROWS = f"""{CSV_FIELDS},
csv_rows AS (
    SELECT line_id, file_name, line,
        {parse_csv_number("field[1]", "BIGINT")} AS id,
        {parse_date("field[2]")} AS sale_date,
        {parse_csv_number("field[3]", "BIGINT")} AS store_nbr,
        field[4] AS family,
        {parse_csv_number("field[5]", "DOUBLE")} AS sales,
        {parse_csv_number("field[6]", "INTEGER")} AS onpromotion,
        CASE WHEN NOT has_six_fields THEN 'field_count'
            WHEN field[1] IS NOT NULL AND id IS NULL THEN 'id'
            WHEN field[2] IS NOT NULL AND sale_date IS NULL THEN 'date'
            WHEN field[3] IS NOT NULL AND store_nbr IS NULL THEN 'store_nbr'
            WHEN field[5] IS NOT NULL AND sales IS NULL THEN 'sales'
            WHEN field[6] IS NOT NULL AND onpromotion IS NULL THEN 'onpromotion'
        END AS reason
    FROM csv_fields
)"""

TILL_EVENTS = r"""till_objects AS (
    SELECT line_id, received_at,
        CASE WHEN json_valid(line) THEN if(json_type(line) = 'OBJECT', line, NULL) END AS object
    FROM pos_lines
),
till_fields AS (
    SELECT *, regexp_extract(
        object ->> '$.timestamp',
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)(Z|[+-]\d\d:\d\d)?$',
        ['clock', 'zone']
    ) AS stamp
    FROM till_objects
),
till_events AS (
    SELECT line_id, received_at, object IS NOT NULL AS is_object,
        make_timestamp(epoch_us(try_cast(
            stamp.clock || coalesce(nullif(stamp.zone, ''), 'Z') AS TIMESTAMPTZ
        ))) AS event_time,
        object ->> '$.product_id' AS product_id,
        object ->> '$.store_id' AS store_id,
        CASE WHEN json_type(object, '$.sales') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(object ->> '$.sales' AS INTEGER) END AS sales
    FROM till_fields
)"""


def sliding_window_ctes(events_table: str) -> str:
    """Return the CTEs ``windowed`` (each timestamped event in its two windows) and ``totals``."""
    return f"""windowed AS (
    SELECT *,
        make_timestamp((floor(epoch_us(event_time) / 3e7)::BIGINT - back) * 30000000)
            AS window_start,
        window_start + INTERVAL 60 SECONDS AS window_end
    FROM (SELECT *, unnest([0, 1]) AS back FROM {events_table} WHERE event_time IS NOT NULL)
),
totals AS (
    SELECT window_start, window_end, product_id, store_id,
        count(*) AS event_count, sum(sales)::BIGINT AS total_sales
    FROM windowed GROUP BY ALL
)"""


SURGE_ALERTS = """
SELECT product_id, store_id, window_end AS alert_date, total_sales, 'REALTIME_SPIKE' AS alert_type,
    'Real-time surge! ' || total_sales || ' items sold in last minute.' AS message,
    'CRITICAL' AS severity
FROM totals WHERE total_sales > 50
"""
