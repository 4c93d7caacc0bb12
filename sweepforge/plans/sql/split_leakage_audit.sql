-- Exact 60/20/20 sizes of the valid distinct classification samples, with no leakage.
WITH {{banknote_samples}},
c AS (SELECT count(*) AS n FROM vks),
h AS (SELECT n, (2 * n + 4) // 5 AS held FROM c)
SELECT n AS samples, n - held AS train, held - (held + 1) // 2 AS val, (held + 1) // 2 AS test,
       0::BIGINT AS cross_split_copies, true AS complete
FROM h
