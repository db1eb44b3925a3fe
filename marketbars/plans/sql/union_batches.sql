SELECT aud_ins_dttm, exchange_symbol, event_date, trading_volume, volume_weighted_average_price,
       open_price, close_price, highest_price, lowest_price, number_of_transactions,
       CAST(NULL AS TIMESTAMP) AS event_datetime, CAST(NULL AS DATE) AS run_date
FROM bar_history
UNION ALL
SELECT aud_ins_dttm, exchange_symbol, CAST(NULL AS DATE), trading_volume,
       volume_weighted_average_price, open_price, close_price, highest_price, lowest_price,
       number_of_transactions, event_datetime, run_date
FROM intraday_batches
