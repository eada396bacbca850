-- The catalog's four stored attributes, unchanged.
SELECT catalog_pos, indicator_symbol, indicator_name, indicator_source, indicator_unit
FROM series_catalog;
