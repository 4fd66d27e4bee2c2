"""Generic DataFrame operators for feature engineering, clustering, scoring and ranking."""
