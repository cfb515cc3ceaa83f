"""cohortlens: weekly cohort indicators over coded primary-care records, built on Spark DataFrames.

Sub-packages:

* ``sources``: declared input schemas, readers and the stored-table writers;
* ``functions``: column expressions (ISO weeks, ages, code normalisation, exact rates, limits);
* ``operators``: generic DataFrame operators (hierarchy closure, week-span and as-of joins,
  leave-one-out spreads, approximate summaries);
* ``plans``: the asthma jobs composed from them (code lists, indicators, cohort, features,
  practice-week aggregates, rates, ratios, refresh);
* ``streaming``: the indicator load and weekly counts as Structured Streaming queries.
"""
