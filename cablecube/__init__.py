"""Subscription-billing warehouse and OLAP layer on Spark DataFrames."""
