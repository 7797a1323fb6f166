"""Preparation of text corpora for language-model training: cleaning, selection and encoding at cluster scale."""
