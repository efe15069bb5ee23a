"""Preparation of training text at scale: language, quality, duplicates, mixing, sharding and token files."""
