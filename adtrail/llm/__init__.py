"""Preparing text corpora for model training.

Operators take and return DataFrames: repetition rules, toxicity, exact
substring and near-duplicate removal, benchmark decontamination, chat
formatting, byte-level BPE, secret scans, language identification and
personal-data tagging.  ``adtrail.llm.jobs`` applies each to a tables folder.
"""
