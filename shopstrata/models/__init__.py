"""Models trained on the shop's data: clustering, propensity scoring, recommendations and grade imputation."""
