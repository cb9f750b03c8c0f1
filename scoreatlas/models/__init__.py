"""Statistical models. Spark aggregates rows into small summary statistics, and models are fitted locally on those."""
