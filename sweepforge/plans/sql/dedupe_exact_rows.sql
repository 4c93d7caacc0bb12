-- Distinct classification samples, smallest scan_id kept.
WITH {{banknote_samples}}
SELECT scan_id, variance, skewness, curtosis, entropy, class FROM ks
