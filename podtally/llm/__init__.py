"""Preparing text for training language models: formatting, counting,
packing, deduplicating and filtering documents."""
