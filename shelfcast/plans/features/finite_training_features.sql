SELECT * FROM training_features WHERE isfinite(COLUMNS('^(pvp_was|delta_|lag|rolling_)'))
