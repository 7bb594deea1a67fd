"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents (or web pages):
licence recognition, exact and near de-duplication, repeated passages,
quality, toxicity and language scores, benchmark decontamination, importance
resampling, hard negatives, personal data, tokenizer encoding and WARC archives.  The operations take DataFrames and return
DataFrames; the thin functions taking ``(spark, tables_dir)`` apply them to a
folder of Parquet tables.
"""
