"""Next-close forecasting: feature scaling, regression models, evaluation and model persistence."""
