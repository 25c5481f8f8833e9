"""Preparing text corpora for language-model training: filtering, deduplication,
scanning, mixing and tokenising documents as Spark jobs."""
