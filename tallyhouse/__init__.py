"""Validate, quarantine, load and analyse a shop's customers, orders and order lines on Spark."""

__version__ = "0.1.0"
