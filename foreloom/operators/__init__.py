"""DataFrame transformations for panel preprocessing, feature engineering and forecast evaluation."""
