"""Prepare text corpora for training language models: extract, filter, deduplicate, sanitise, tokenise and pack."""
