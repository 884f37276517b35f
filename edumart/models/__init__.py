"""Prediction, recommendation and segmentation models trained on the platform's tables."""
