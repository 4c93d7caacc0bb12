-- Distinct classification samples per class value.
WITH {{banknote_samples}}
SELECT class, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM ks GROUP BY class
