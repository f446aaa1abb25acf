"""Word statistics and sentiment classifiers for large datasets of product comments."""

__version__ = "0.1.0"
