"""caclens: acquisition-funnel analytics on Spark.

Providers sign up through marketing channels, patients visit provider pages
and send contact requests, and the business spends money per channel and
campaign.  caclens turns those raw tables into typed staging views, weekly
acquisition-cost and funnel marts, monthly cohorts, data-quality reports,
current-state and history tables, streaming marts and simple models, all as
Spark DataFrame plans.

Layout:
    sources/    reading raw tables, CSV hand-off, stored snapshot tables
    functions/  column expressions shared by every job (weeks, rounding, hashing)
    operators/  DataFrame -> DataFrame transformations
    plans/      jobs that read a source folder and run operators end to end
    streaming/  Structured Streaming versions of the marts and upserts
"""

__version__ = "0.1.0"
