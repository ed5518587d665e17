"""Grade classifiers: features, fitting, scoring, persistence and model search."""
