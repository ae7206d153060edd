"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or transcripts);
``queries`` applies them to whole tables with production parameters.
"""
