WITH checked AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN exchange_symbol IS NULL OR event_date IS NULL THEN 'null_key' END,
    CASE WHEN trading_volume IS NULL OR volume_weighted_average_price IS NULL
              OR open_price IS NULL OR close_price IS NULL OR highest_price IS NULL
              OR lowest_price IS NULL OR number_of_transactions IS NULL THEN 'null_measure' END,
    CASE WHEN isnan(volume_weighted_average_price) OR isnan(open_price) OR isnan(close_price)
              OR isnan(highest_price) OR isnan(lowest_price) THEN 'nan_price' END,
    CASE WHEN NOT isnan(highest_price) AND NOT isnan(lowest_price)
              AND highest_price < lowest_price THEN 'high_below_low' END,
    CASE WHEN (NOT isnan(open_price) AND NOT isnan(lowest_price) AND open_price < lowest_price)
              OR (NOT isnan(open_price) AND NOT isnan(highest_price) AND open_price > highest_price)
         THEN 'open_outside_range' END,
    CASE WHEN (NOT isnan(close_price) AND NOT isnan(lowest_price) AND close_price < lowest_price)
              OR (NOT isnan(close_price) AND NOT isnan(highest_price) AND close_price > highest_price)
         THEN 'close_outside_range' END,
    CASE WHEN (NOT isnan(volume_weighted_average_price) AND NOT isnan(lowest_price)
               AND volume_weighted_average_price < lowest_price)
              OR (NOT isnan(volume_weighted_average_price) AND NOT isnan(highest_price)
               AND volume_weighted_average_price > highest_price)
         THEN 'vwap_outside_range' END,
    CASE WHEN trading_volume <= 0 THEN 'nonpositive_volume' END
  ], lambda x: x IS NOT NULL)) AS problems
  FROM bar_history
)
SELECT * FROM checked WHERE len(problems) > 0
