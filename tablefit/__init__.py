"""tablefit: statistical modelling on Spark DataFrames.

Load and clean tables, split them, fit one model or one model per group
(least squares, ridge with GCV, Gaussian and logistic GLMs, class-weighted
decision trees, random forests), keep the fitted models as ordinary
queryable tables, and score and evaluate them with joins and aggregations.

Training never gathers a group's rows in one place: linear models are
solved from mergeable moments, logistic models from one aggregation per
Newton step, and trees from class counts aggregated level by level.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
