"""MLlib models: gradient-boosted approval regression, model evaluation and theme clustering."""
