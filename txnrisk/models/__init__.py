"""The fraud classifier, challenger models, and tools for model evaluation and explainability."""
