SELECT count(*) AS summary_days FROM daily
