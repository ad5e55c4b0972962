SELECT sent_at::DATE AS sent_date, endpoint, coalesce(error, 'ok') AS outcome, count(*) AS n_calls,
    min(seq) AS first_seq,
    count(*) / sum(count(*)) OVER (PARTITION BY sent_date, endpoint) AS call_share
FROM checked_calls WHERE sent_at IS NOT NULL AND error IS DISTINCT FROM 'unknown_endpoint'
GROUP BY sent_date, endpoint, outcome
