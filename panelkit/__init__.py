"""panelkit: panel-data analytics on Spark.

Load unit-by-period panels and their detail tables, link them on messy keys,
summarise them, build lags and event-time indicators, estimate fixed-effects
difference-in-differences and event-study models with clustered standard
errors, and train and evaluate linear, logistic and cross-validated lasso
models. Every step that grows with the data runs as a Spark job; the driver
only holds model-sized matrices.
"""

__version__ = "0.1.0"
