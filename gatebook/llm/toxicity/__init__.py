"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration."""

from gatebook.llm.toxicity.model import THRESHOLD, ToxicityModel, drop_toxic, train

__all__ = ["THRESHOLD", "ToxicityModel", "drop_toxic", "train"]
