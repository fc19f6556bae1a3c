"""churnlens: subscriber-retention analytics on Spark.

From a subscriber snapshot table and a table of churn-model scores the library
builds the scored table, the dashboard report sections, retention and upsell
campaign tables, seasonality views, data-quality checks, churn-model training,
scoring and attribution, and batch prompts for segment advice.

Every operator is a function from DataFrames to a DataFrame (or a fitted
model), so Catalyst plans the whole job and the same code runs on a laptop or
on a cluster. The only actions taken while a plan is built are small ones:
counting a lookup before broadcasting it, checkpointing a small intermediate
table that several branches read, and the counts behind exact-size samples.
"""

__version__ = "0.1.0"
