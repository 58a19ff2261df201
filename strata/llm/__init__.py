"""Preparation of training text: de-duplication, filters, scans, extraction and tokens.

Each module holds one operator as functions from DataFrame to DataFrame. They
work on whole texts, keep their memory bounded by a batch of rows, and write
intermediate tables only to the folder named by ``spark.checkpoint.dir``.
"""
