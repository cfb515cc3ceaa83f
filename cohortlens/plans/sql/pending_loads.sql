-- uses: catalog
SELECT c.source, f.feed, CAST(c.load_week AS INTEGER) AS iso_year_week
FROM catalog c,
     (VALUES ('event_indicators'), ('steroid_indicators_local'), ('steroid_indicators_national'),
             ('inhaler_indicators_local'), ('inhaler_indicators_national')) f(feed)
