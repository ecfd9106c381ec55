"""Model training, evaluation, bundles and model-specific numerics."""
