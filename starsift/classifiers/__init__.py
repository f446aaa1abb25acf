"""Classifiers over hashed TF-IDF features.

A classifier's ``fit`` takes comments with a ``label`` and returns a model that includes its IDF weights.
A model's ``predict`` takes hashed comments and adds ``prediction``, in one pass without a shuffle.
"""

from starsift.classifiers.naive_bayes import NaiveBayes, NaiveBayesModel
from starsift.classifiers.svm import ConvergedSvm, LinearSvm, SvmModel
from starsift.classifiers.tree import DecisionTree, TreeModel

Classifier = NaiveBayes | LinearSvm | ConvergedSvm | DecisionTree
Model = NaiveBayesModel | SvmModel | TreeModel

__all__ = [
    "Classifier",
    "ConvergedSvm",
    "DecisionTree",
    "LinearSvm",
    "Model",
    "NaiveBayes",
    "NaiveBayesModel",
    "SvmModel",
    "TreeModel",
]
