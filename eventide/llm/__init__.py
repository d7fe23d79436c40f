"""Preparation of large text corpora: cleaning, de-duplication, decontamination,
language identification, extraction from web pages, mixing and sharding."""
