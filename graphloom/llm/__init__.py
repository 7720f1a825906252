"""Operators that turn raw crawled text into language-model training data:
scoring, cleaning, deduplication, decontamination, formatting and mixing."""
