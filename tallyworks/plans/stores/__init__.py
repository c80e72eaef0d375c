"""Retail store domain: the point-of-sale transaction feed and the user account export."""
