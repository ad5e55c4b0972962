WITH calls AS (
    SELECT DISTINCT seq, sent_at, endpoint, endpoint = '/actual_prices/' AS is_report,
        CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM service_calls
), fields AS (
    SELECT seq, key, type IN ('BIGINT', 'UBIGINT') AS is_integer, type = 'VARCHAR' AS is_text,
        is_integer OR type = 'DOUBLE' AS is_number, value ->> '$' AS content,
        TRY_CAST(content AS DOUBLE) AS number
    FROM calls, json_each(body)
    QUALIFY id = max(id) OVER (PARTITION BY seq, key)
), typed AS (
    SELECT seq,
        count(content) FILTER (key IN ('sku', 'time_key')) AS keys_given,
        count(content) FILTER (key IN ('pvp_is_competitorA_actual', 'pvp_is_competitorB_actual'))
            AS actuals_given,
        max(content) FILTER (key = 'sku' AND (is_text OR is_integer)) AS sku,
        max(TRY_CAST(number AS INT)) FILTER (key = 'time_key' AND (
            is_number AND number = trunc(number)
            OR is_text AND regexp_full_match(content, ' *\d+ *'))) AS time_key,
        max(price) FILTER (key = 'pvp_is_competitorA_actual') AS actual_a,
        max(price) FILTER (key = 'pvp_is_competitorB_actual') AS actual_b
    FROM (
        SELECT *, CASE WHEN isfinite(number)
            AND regexp_full_match(content, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN number END AS price
        FROM fields
    )
    GROUP BY seq
), judged AS (
    SELECT *, CASE
        WHEN endpoint NOT IN ('/forecast_prices/', '/actual_prices/') THEN 'unknown_endpoint'
        WHEN body IS NULL THEN 'bad_json'
        WHEN coalesce(keys_given, 0) < 2 OR is_report AND actuals_given < 2 THEN 'missing_field'
        WHEN sku IS NULL OR time_key IS NULL
            OR is_report AND (actual_a IS NULL OR actual_b IS NULL) THEN 'bad_value'
        WHEN NOT is_report AND (time_key NOT BETWEEN 10000000 AND 99999999
            OR try_strptime(time_key::VARCHAR, '%Y%m%d') IS NULL) THEN 'bad_date'
    END AS error
    FROM calls LEFT JOIN typed USING (seq)
)
SELECT seq, sent_at, endpoint,
    CASE WHEN error IS NULL THEN sku END AS sku,
    CASE WHEN error IS NULL THEN time_key END AS time_key,
    CASE WHEN error IS NULL THEN actual_a END AS pvp_is_competitora_actual,
    CASE WHEN error IS NULL THEN actual_b END AS pvp_is_competitorb_actual,
    error
FROM judged
