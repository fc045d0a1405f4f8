"""Exploratory data analysis jobs for cleaned subscriber data and churn."""
