"""Composed jobs: the medallion pipeline and the catalog of runnable queries."""
