"""Cross-validated model fitting on MLlib: logistic regression, boosted
trees and random forests, scored by exact ROC AUC or R² per fold."""
