"""reviewlens: review analytics and top-k product recommendation on Spark.

Raw review exports become typed reviews, deduplicated interactions, product
and segment statistics, an offline train/test split, an implicit-feedback
ALS model with two popularity baselines, ranking metrics and summary reports,
plus streaming ingest of new reviews. Every stage is a Spark job over
DataFrames; see ``reviewlens.plans`` for the jobs and named queries.
"""

__version__ = "0.1.0"
