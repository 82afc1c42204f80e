"""DataFrame-to-DataFrame operators over prices, predictions and storage trials."""
