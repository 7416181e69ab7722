"""DuckDB reference SQL for the evaluation queries."""

from marketframe.queries.common_sql import finite_or_null, nan_to_null, to_exchange_time

_DEDUPLICATED_FORECASTS = "SELECT DISTINCT ON (run_id, target_date) * FROM forecasts"

_VALID_FORECASTS = f"""
SELECT *, reference_price + actual_change AS actual_close, reference_price + predicted_change AS predicted_close
FROM ({_DEDUPLICATED_FORECASTS}) WHERE isfinite(reference_price) AND isfinite(predicted_change) AND isfinite(actual_change)
"""

ALIGN_FORECASTS = f"""
WITH official AS (
    SELECT symbol, {to_exchange_time("bar_ts")}::DATE AS target_date, bar_id, close FROM daily_bars
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, target_date)
)
SELECT run_id, symbol, target_date, bar_id IS NOT NULL AS matched,
    {finite_or_null("reference_price")} + {finite_or_null("predicted_change")} AS predicted_close,
    {finite_or_null("close")} AS official_close, official_close - predicted_close AS close_error
FROM ({_DEDUPLICATED_FORECASTS}) LEFT JOIN official USING (symbol, target_date)
"""

FORECAST_BASIS_POINTS = f"""
SELECT run_id, symbol, target_date, reference_price, actual_close, predicted_close,
    (actual_close / reference_price - 1) * 10000 AS actual_bps,
    (predicted_close / reference_price - 1) * 10000 AS predicted_bps, actual_bps - predicted_bps AS error_bps,
    CASE sign(error_bps) WHEN 1 THEN 'under' WHEN -1 THEN 'over' ELSE 'exact' END AS side
FROM ({_VALID_FORECASTS}) WHERE reference_price <> 0
"""

FORECAST_METRICS = f"""
SELECT run_id, symbol, count(*) AS days, avg(e * e) AS mse, sqrt(mse) AS rmse, avg(abs(e)) AS mae,
    avg(e) AS mean_offset, avg(predicted_change) AS mean_predicted_change, avg(actual_change) AS mean_actual_change,
    avg(predicted_close) AS mean_predicted_close, avg(actual_close) AS mean_actual_close,
    100 * avg(((actual_change > 0) = (predicted_change > 0))::INT) AS hit_rate
FROM (SELECT *, actual_change - predicted_change AS e FROM ({_VALID_FORECASTS})) GROUP BY run_id, symbol
"""

BPS_ERROR_SUMMARY = f"""
SELECT run_id, symbol, count(*) AS days, avg(error_bps) AS mean_error, stddev_samp(error_bps) AS stddev_error,
    avg(abs(error_bps)) AS mean_abs_error, min(error_bps) AS min_error, max(error_bps) AS max_error,
    least(min(actual_bps), min(predicted_bps)) AS min_move, greatest(max(actual_bps), max(predicted_bps)) AS max_move,
    100 * avg((sign(actual_bps) = sign(predicted_bps))::INT) AS sign_hit_rate
FROM ({FORECAST_BASIS_POINTS}) GROUP BY ALL
"""

LARGE_ERRORS = f"""
SELECT * EXCLUDE (actual_bps, predicted_bps, side) FROM ({FORECAST_BASIS_POINTS}) WHERE abs(error_bps) > 50
"""

MONTHLY_ERRORS = f"""
SELECT run_id, symbol, month(target_date)::INT AS month, count(*) AS days, avg(error_bps) AS mean_error,
    stddev_samp(error_bps) AS stddev_error
FROM ({FORECAST_BASIS_POINTS}) GROUP BY ALL
"""

UP_DOWN_ERRORS = f"""
SELECT run_id, symbol, CASE WHEN actual_bps > 0 THEN 'up' ELSE 'down' END AS move, count(*) AS days,
    avg(error_bps) AS mean_error, avg(abs(error_bps)) AS mean_abs_error
FROM ({FORECAST_BASIS_POINTS}) WHERE actual_bps <> 0 GROUP BY ALL
"""

ERROR_HISTOGRAM = f"""
WITH errors AS ({FORECAST_BASIS_POINTS}),
ranges AS (
    SELECT run_id, symbol, floor(min(error_bps))::BIGINT AS low,
        greatest(ceil((ceil(max(error_bps)) - low) / 5), 1)::BIGINT AS bins
    FROM errors GROUP BY run_id, symbol
)
SELECT run_id, symbol, bin, low + 5 * bin AS bin_start, low + 5 * bin + 5 AS bin_end,
    count(*) FILTER (error_bps >= low + 5 * bin AND (error_bps < low + 5 * bin + 5 OR bin = bins - 1)) AS days
FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges) JOIN errors USING (run_id, symbol)
GROUP BY run_id, symbol, bin, low
"""

_CLASSES = "['DOWN', 'UNCHANGED', 'UP']"

_CLASSIFIED_FORECASTS = f"""
SELECT *, {_CLASSES}[list_position(probabilities, list_max(probabilities))] AS guess FROM ({_DEDUPLICATED_FORECASTS})
WHERE list_contains({_CLASSES}, true_direction) AND len(probabilities) = 3
    AND isfinite(probabilities[1]) AND isfinite(probabilities[2]) AND isfinite(probabilities[3])
"""

CONFUSION_MATRIX = f"""
SELECT run_id, symbol, true_class, predicted_class,
    count(*) FILTER (true_direction = true_class AND guess = predicted_class) AS days
FROM (
    SELECT *, unnest({_CLASSES}) AS predicted_class
    FROM (SELECT *, unnest({_CLASSES}) AS true_class FROM ({_CLASSIFIED_FORECASTS}))
)
GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH counts AS (
    SELECT run_id, symbol, label, count(*) FILTER (true_direction = label AND guess = label) AS correct,
        count(*) FILTER (guess = label) AS guesses, count(*) FILTER (true_direction = label) AS support,
        avg((true_direction = guess)::INT) AS accuracy
    FROM (SELECT *, unnest({_CLASSES}) AS label FROM ({_CLASSIFIED_FORECASTS})) GROUP BY ALL
),
scores AS (
    SELECT run_id, symbol, label, coalesce(correct / nullif(guesses, 0), 0) AS "precision",
        coalesce(correct / nullif(support, 0), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1, support, accuracy
    FROM counts
)
SELECT * FROM scores
UNION ALL
SELECT run_id, symbol, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM scores GROUP BY run_id, symbol
UNION ALL
SELECT run_id, symbol, 'weighted', weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM scores GROUP BY run_id, symbol
"""

MULTITASK_METRICS = f"""
SELECT run_id, f.symbol, count(*) AS days, avg(((actual_change - predicted_change) / price_scale) ** 2) AS price_mse,
    avg(abs(actual_change - predicted_change) / price_scale) AS price_mae,
    avg(-ln(greatest(probabilities[list_position({_CLASSES}, true_direction)], 1e-7))) AS cross_entropy,
    avg((true_direction = guess)::INT) AS accuracy, price_mse + cross_entropy AS total_loss
FROM ({_CLASSIFIED_FORECASTS}) f JOIN saved_models USING (run_id)
WHERE isfinite(predicted_change) AND isfinite(actual_change) AND price_scale > 0 AND NOT isnan(price_scale)
GROUP BY run_id, f.symbol
"""

EARLY_STOPPING = f"""
WITH epochs AS (SELECT DISTINCT run_id, symbol, epoch, {nan_to_null("val_loss")} AS val_loss FROM fit_history),
judged AS (
    SELECT *, val_loss IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM epochs b
        WHERE b.run_id = e.run_id AND b.symbol = e.symbol AND b.epoch < e.epoch AND b.val_loss <= e.val_loss
    ) AS improves
    FROM epochs e
),
stops AS (
    SELECT run_id, symbol, coalesce(min(epoch) FILTER (stale = 10), max(epoch)) AS stop_epoch,
        max(stale) = 10 AS stopped_early
    FROM (
        SELECT *, sum((NOT improves)::INT) OVER (PARTITION BY run_id, symbol ORDER BY epoch ROWS 9 PRECEDING) AS stale
        FROM judged
    )
    GROUP BY run_id, symbol
)
SELECT run_id, symbol, stop_epoch, stopped_early, max(epoch) FILTER (improves) AS best_epoch,
    min(val_loss) AS best_val_loss
FROM stops JOIN judged USING (run_id, symbol) WHERE epoch <= stop_epoch GROUP BY ALL
"""

BEST_RUN_PER_SYMBOL = f"""
WITH chosen AS (
    SELECT symbol, count(*) OVER (PARTITION BY symbol) AS candidates, run_id, best_epoch, best_val_loss
    FROM ({EARLY_STOPPING}) WHERE best_val_loss IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY best_val_loss, run_id) = 1
),
tested AS (SELECT * FROM ({_DEDUPLICATED_FORECASTS}) WHERE isfinite(predicted_change) AND isfinite(actual_change))
SELECT chosen.*, count(target_date) AS days, sqrt(avg((actual_change - predicted_change) ** 2)) AS rmse,
    sqrt(avg(actual_change ** 2)) AS no_change_rmse
FROM chosen LEFT JOIN tested USING (run_id, symbol) GROUP BY ALL
"""
