"""Retail price tracking on Spark: from scraped product pages to basket inflation reports."""

__version__ = "0.1.0"
