"""heedline: attention analytics over multilingual hourly pageview logs, on Spark.

The package turns raw hourly page-view counts and a knowledge-graph entity
snapshot into daily attention tables (per entity, day, language and medium),
trend, cross-language and unresolved-traffic marts, data-quality checks, and
warehouse job telemetry.  Every operator is a function from DataFrames to a
DataFrame; jobs in :mod:`heedline.plans` wire them to storage.
"""

__version__ = "0.1.0"
