-- uses: weeks
SELECT iso_year, iso_week, year_week, week_start, week_end, lookback_start FROM weeks
