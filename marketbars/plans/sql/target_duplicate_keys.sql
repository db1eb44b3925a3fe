SELECT exchange_symbol, event_date, count(*) AS rows,
       count(DISTINCT (aud_ins_dttm, exchange_symbol, event_date, trading_volume,
                       volume_weighted_average_price, open_price, close_price, highest_price,
                       lowest_price, number_of_transactions)) AS distinct_rows,
       min(aud_ins_dttm) AS first_stamp, max(aud_ins_dttm) AS last_stamp
FROM bar_history WHERE exchange_symbol IS NOT NULL AND event_date IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
