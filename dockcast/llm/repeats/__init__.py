"""Corpus-wide exact substring deduplication using suffix arrays or suffix trees."""
