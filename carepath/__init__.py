"""Thirty-day hospital readmission analytics on Spark.

The package turns raw longitudinal clinical tables (patients, encounters,
conditions, medications, procedures, observations) into a labelled cohort of
index admissions, derives a 17-feature modelling table, splits it, fits
logistic regression, random forest and gradient-boosted trees with MLlib and
evaluates them.  Every step is a DataFrame transformation planned by
Catalyst; only small aggregates and model parameters reach the driver.
"""

__all__ = ["session"]
