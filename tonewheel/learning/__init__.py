"""Model training and selection.

Logistic regression and SVM models are fitted with MLlib. For trees and neural networks MLlib would
densify the sparse features, and for grid search it would rescan the data for every candidate, so
those three aggregate their histograms or gradients over row batches instead.
"""
