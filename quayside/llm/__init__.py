"""Operators for preparing language-model training data: filtering, deduplication,
decontamination, redaction, archives and tokenisation, each over whole tables."""
