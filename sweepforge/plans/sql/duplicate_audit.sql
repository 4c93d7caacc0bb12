-- Rows before and after exact de-duplication over each sample table's data columns.
WITH {{banknote_samples}}, {{building_samples}}
SELECT 'banknote_scans' AS table_name, (SELECT count(*) FROM banknote_scans) AS rows_before,
       (SELECT count(*) FROM ks) AS rows_after,
       (SELECT count(*) FROM banknote_scans) - (SELECT count(*) FROM ks) AS removed,
       5 AS data_columns
UNION ALL
SELECT 'building_surveys', (SELECT count(*) FROM building_surveys), (SELECT count(*) FROM bs),
       (SELECT count(*) FROM building_surveys) - (SELECT count(*) FROM bs), 10
