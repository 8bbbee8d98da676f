"""Statistical and machine learning models fitted to the readings."""
