"""Prediction, segmentation and outlier detection models trained on the visit log."""
