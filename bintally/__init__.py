"""Cycle-count planning for automated warehouses, on Spark."""

from bintally.config import CampaignConfig
from bintally.errors import CampaignError

__all__ = ["CampaignConfig", "CampaignError"]
