"""Credit card accounts: cleaning, feature engineering, default prediction, model evaluation and explainability."""
