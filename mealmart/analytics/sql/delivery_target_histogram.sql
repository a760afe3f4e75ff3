SELECT * EXCLUDE (kind) FROM {{duration_histograms}} WHERE kind = 'target'
ORDER BY bin
