-- Every series with its 1-based position by name (binary order), ties by id.
SELECT row_number() OVER (ORDER BY indicator_name COLLATE "C", indicator_id) AS list_pos,
       indicator_id, indicator_symbol, indicator_name, indicator_source, indicator_unit
FROM indicators;
