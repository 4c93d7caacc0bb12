-- Key, feature vector in column order and DOUBLE label for every stored scan.
SELECT scan_id, [variance, skewness, curtosis, entropy] AS features, class::DOUBLE AS label
FROM banknote_scans
