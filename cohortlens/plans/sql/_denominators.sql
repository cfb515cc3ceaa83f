-- uses: reportable
SELECT practice_id, iso_year, iso_week, name, CAST(value AS BIGINT) AS value
FROM (SELECT * FROM (SELECT practice_id, iso_year, iso_week, TotalDenominator, PopulationMale, PopulationFemale, Population00to04, Population05to15, Population16to64, Population65Plus, AsthmaPrevalence, Asthma65Plus FROM reportable) UNPIVOT INCLUDE NULLS (value FOR name IN (TotalDenominator, PopulationMale, PopulationFemale, Population00to04, Population05to15, Population16to64, Population65Plus, AsthmaPrevalence, Asthma65Plus)))
