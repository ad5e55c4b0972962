-- rows_to_score := finite_training_features
WITH errors AS (
    SELECT competitor, tree_no, time_key > (SELECT cutoff FROM holdout_cutoff) AS validates,
        abs(pvp_was - sum(leaf_value) OVER (
            PARTITION BY competitor, sku, time_key ORDER BY tree_no)) AS error
    FROM reached_leaves JOIN rows_to_score USING (competitor, sku, time_key)
), curve AS (
    SELECT competitor, tree_no AS round_no, avg(error) FILTER (NOT validates) AS train_mae,
        avg(error) FILTER (validates) AS validation_mae
    FROM errors GROUP BY competitor, tree_no HAVING bool_or(validates) AND bool_or(NOT validates)
), bests AS (
    SELECT a.competitor, a.round_no, first(b.round_no ORDER BY b.validation_mae, b.round_no) AS best
    FROM curve a JOIN curve b ON b.competitor = a.competitor AND b.round_no <= a.round_no
    GROUP BY a.competitor, a.round_no
), stops AS (
    SELECT competitor,
        coalesce(min(round_no) FILTER (round_no >= best + 50), max(round_no)) AS round_no
    FROM bests GROUP BY competitor
)
SELECT c.*, c.round_no <= s.round_no AS reached, c.round_no = s.best AS is_best
FROM curve c JOIN (SELECT * FROM stops JOIN bests USING (competitor, round_no)) s USING (competitor)
