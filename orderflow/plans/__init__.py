"""Composed jobs: named queries over a data folder, insight runs, backfills and views."""
