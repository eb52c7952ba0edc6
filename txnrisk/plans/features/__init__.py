"""Feature engineering, scaling, train/test splitting and feature analysis."""
