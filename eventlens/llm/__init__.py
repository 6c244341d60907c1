"""Preparation of training text: duplicate removal, filtering, decontamination, chat formatting, packing and sharding."""
