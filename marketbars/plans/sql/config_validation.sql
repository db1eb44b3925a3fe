WITH
-- use: configs
-- use: stocks
syms AS (SELECT config_id, list(symbol ORDER BY pos) AS syms FROM cfg_symbols GROUP BY 1),
ent AS (
  SELECT config_id, bool_or(min_price IS NULL OR max_price IS NULL) AS bad,
         bool_or(min_price > max_price) AS inv, list(exchange_symbol) AS keys
  FROM cfg_th_all GROUP BY 1
),
checked AS (
  SELECT c.config_id, c.config_name,
    CASE WHEN NOT c.is_object THEN ['unparsable'] ELSE list_sort(list_filter([
      CASE WHEN json_type(c.doc, '$.stocks') IS DISTINCT FROM 'ARRAY' THEN 'no_stocks' END,
      CASE WHEN json_type(c.doc, '$.thresholds') IS DISTINCT FROM 'OBJECT'
           THEN 'no_thresholds' END,
      CASE WHEN coalesce(e.bad, false) THEN 'bad_bound' END,
      CASE WHEN coalesce(e.inv, false) THEN 'inverted_bound' END,
      CASE WHEN len(list_filter(coalesce(e.keys, []),
                                lambda k: NOT list_contains(coalesce(s.syms, []), k))) > 0
           THEN 'unlisted_threshold' END,
      CASE WHEN len(list_filter(coalesce(s.syms, []),
                                lambda x: NOT list_contains(coalesce(e.keys, []), x))) > 0
           THEN 'unbounded_symbol' END,
      CASE WHEN len(coalesce(s.syms, [])) > len(list_distinct(coalesce(s.syms, [])))
           THEN 'repeated_symbol' END,
      CASE WHEN json_type(c.doc, '$.send_to') IS NULL OR json_type(c.doc, '$.send_to') = 'NULL'
                OR (json_type(c.doc, '$.send_to') = 'ARRAY'
                    AND json_array_length(c.doc, '$.send_to') = 0) THEN 'no_recipients' END
    ], lambda x: x IS NOT NULL)) END AS problems
  FROM cfg c LEFT JOIN syms s USING (config_id) LEFT JOIN ent e USING (config_id)
)
SELECT config_id, config_name, problems FROM checked WHERE len(problems) > 0
