SELECT * EXCLUDE (kind) FROM {{duration_histograms}} WHERE kind = 'completed'
ORDER BY bin
