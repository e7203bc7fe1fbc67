"""Preparing text corpora for language-model training: duplicates, quality,
benchmark leaks, secrets, licences, hosts, source mixing and archive fixity."""
