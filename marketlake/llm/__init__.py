"""Preparation of text for training language models: personal data, language, tokens, chat
templates, licences, toxicity, repeats, near duplicates, neighbour search and benchmark leaks."""
